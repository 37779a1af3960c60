"""What jobs leave in their tables after partial, repeated and later runs."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import dataset
from feedlens.operators import anomaly
from feedlens.plans import jobs
from feedlens.sources.tables import load_tables, read_feed_actions


def _rows(df):
    return sorted(map(str, df.collect()))


def test_ingesting_pieces_equals_one_run(spark, scratch):
    feed = load_tables(spark, dataset("sf0.001")).feed
    day = F.to_date("received_at")
    pieces = [feed.where(day < "2026-03-01"), feed.where(day >= "2026-03-01"), feed.where(day == "2026-03-05")]
    for piece in pieces:
        jobs.ingest_feed_actions(piece, f"{scratch}/pieces")
    jobs.ingest_feed_actions(feed, f"{scratch}/whole")
    for status in ("clean", "quarantine"):
        a, b = (jobs.read_ingested(spark, f"{scratch}/{t}", status) for t in ("pieces", "whole"))
        assert _rows(a.select(*sorted(a.columns))) == _rows(b.select(*sorted(b.columns)))


def test_a_stop_while_a_piece_is_stored_loses_nothing(spark, scratch):
    feed, path = load_tables(spark, dataset("sf0.001")).feed, f"{scratch}/stopped-ingest"
    day = F.to_date("received_at")
    jobs.ingest_feed_actions(feed.where(day < "2026-03-05"), path)
    piece = feed.where(day == "2026-03-05")
    want = _rows(jobs.ingest_feed_actions(piece, path))
    stored = {f for f in glob.glob(f"{path}/*/*/*.parquet")}
    # A stop after old partitions were deleted and before new ones were moved in takes these files away.
    for file in (f for f in stored if "arrival_day=2026-03-05" in f):
        os.remove(file)
    assert len(jobs.read_ingested(spark, path).head(1)) == 1
    assert _rows(jobs.ingest_feed_actions(piece, path)) == want
    assert {f for f in stored if "arrival_day=2026-03-05" not in f} <= set(glob.glob(f"{path}/*/*/*.parquet"))


def test_repair_keeps_untouched_buckets(spark, scratch):
    t, path = load_tables(spark, dataset("sf0.01")), f"{scratch}/repaired"
    history = anomaly.history_bucket_metrics(t.feed, t.messages)
    history.withColumn("bucket_date", F.to_date("ts")).write.partitionBy("bucket_date").parquet(path)
    jobs.late_arrival_repair(t.feed, t.messages, "2026-03-26T12:07:00", path).count()
    assert _rows(spark.read.parquet(path).select(*history.columns)) == _rows(history)


def test_later_alert_run_keeps_earlier_checks(spark, scratch):
    t, path = load_tables(spark, dataset("sf0.01")), f"{scratch}/checks"
    silent = t.feed.where("ts < '2026-03-26 19:45:00'")  # made-up outage of the feed
    first = jobs.anomaly_alert_job(silent, t.messages, "2026-03-26T20:15:00", path)
    jobs.anomaly_alert_job(silent, t.messages, "2026-03-26T20:31:00", path)
    assert {r.ts for r in first.select("ts").distinct().collect()} == {dt.datetime(2026, 3, 26, 20, 0)}
    stored = spark.read.parquet(path)
    assert stored.select("bucket_ts").distinct().count() == 2
    assert _rows(stored.where("ts = '2026-03-26 20:00:00'").select(*first.columns)) == _rows(first)
    assert first.where("metric = 'views' and value = 0").count() > 0


def test_a_log_without_a_declared_column_fails_at_the_read(spark, scratch):
    path = f"{scratch}/narrow-log"
    load_tables(spark, dataset("sf0.001")).feed.drop("exp_group").write.parquet(path)
    with pytest.raises(ValueError, match="exp_group"):
        read_feed_actions(spark, path)
