"""The analytics: audience, cohorts, experiments, daily summary, anomaly detection, data quality."""
