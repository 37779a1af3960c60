"""Structured Streaming jobs: bucket metrics, anomaly alerts, the daily summary, late-data handling."""
