"""Days, weeks and buckets are UTC whatever the session time zone: results do not move with it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from feedlens.plans import catalog
from tests.conftest import dataset

QUERIES = ["daily_feed_kpis", "intraday_kpis", "bucket_metrics", "day_n_retention", "weekly_lifecycle",
           "stickiness", "dimension_rollup", "ensemble_band", "ingest_quality_report"]


def _rows(spark, name):
    df = getattr(catalog, name)(spark, dataset("sf0.01"))
    cols = [F.unix_micros(c).alias(c) if isinstance(df.schema[c].dataType, TimestampType) else F.col(c)
            for c in df.columns]
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("name", QUERIES)
def test_results_do_not_depend_on_session_zone(spark, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _rows(spark, name)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _rows(spark, name) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
