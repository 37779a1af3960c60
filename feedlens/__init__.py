"""feedlens: product analytics for a news-feed and messenger app on Spark.

The package turns raw device event logs (feed views and likes, messages) into
audience, retention, experiment, daily-summary and anomaly-alert tables. Every
operator is a plain ``DataFrame -> DataFrame`` function built from Spark's own
relational operators, so Catalyst prunes columns, pushes time filters into the
Parquet scan and plans the shuffles.

Sub-packages:

* ``sources``   -- typed readers for the logs and the experiment catalogue, table sinks.
* ``functions`` -- column helpers: UTC days and buckets, rounding, hashing, seeded draws, p-values.
* ``operators`` -- the analytics themselves (audience, cohorts, experiments, summary, anomaly, quality).
* ``plans``     -- scheduled jobs and reports assembled from the operators, and the query catalogue.
* ``streaming`` -- Structured Streaming versions of the bucket metrics, alerts and the daily summary.
"""

__version__ = "0.1.0"
