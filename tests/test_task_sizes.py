"""How validation deals a log over tasks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import quality
from feedlens.sources.tables import load_tables
from tests.conftest import dataset
from tests.test_plans import plan_text


def test_validation_has_more_tasks_for_more_rows(spark, monkeypatch):
    feed = load_tables(spark, dataset("sf0.001")).feed
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 200)
    assert quality.validated_feed(feed).rdd.getNumPartitions() == 8 + feed.count() // 200


def test_tasks_are_alike_and_hold_few_days(spark, monkeypatch):
    # made-up log: one day and one user have most of the rows
    at = F.timestamp_seconds(F.lit(1_772_409_600) + F.when(F.col("id") < 6_000, F.col("id")).otherwise(F.col("id") % 20 * 86_400 + F.col("id")))
    values = {"user_id": F.when(F.col("id") % 5 > 0, 1).otherwise(F.col("id")), "post_id": F.col("id"), "action": F.lit("view"), "ts": at}
    feed = spark.range(8_000).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.FEED_ACTIONS])
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 1_000)
    dealt = quality.validated_feed(feed)
    assert "rangepartitioning" not in plan_text(dealt)  # would read the whole log for a sample
    found = Counter((r[0], r.event_date) for r in dealt.select(F.spark_partition_id(), "event_date").collect())
    sizes = Counter()
    for (task, _), rows in found.items():
        sizes[task] += rows
    assert len(sizes) == 16 and sum(sizes.values()) == 8_000 and max(sizes.values()) < 650
    assert len(found) <= 16 + len({day for _, day in found})


def test_validation_keeps_odd_rows_once(spark):
    # made-up rows with missing values, early and late days and copies
    early, late = dt.datetime(1969, 12, 31, 23), dt.datetime(2999, 1, 1)
    rows = [(1, 5, " View", early, late, None, None, None, None, None, None, None), (1, 5, "view", early, late, *[None] * 7),
            (1, None, "like", late, late, *[None] * 7), (2, 5, None, late, late, *[None] * 7), (None, 5, "like", None, None, *[None] * 7)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FEED_ACTIONS)
    got = quality.validated_feed(spark.createDataFrame(rows * 3, schema)).select("user_id", "action", "event_date", "reason", "status").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (1, "view", early.date(), None, "clean"), (1, "like", late.date(), "missing_post", "quarantine"),
        (2, None, late.date(), "unknown_action", "quarantine"), (None, "like", None, None, "clean")], key=str)
    assert quality.validated_feed(spark.createDataFrame([], schema)).count() == 0
