"""How a log is landed by day of arrival."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedlens.sources.arrivals import by_arrival_day
from feedlens.sources.tables import load_tables
from tests.conftest import dataset


def test_rows_of_a_day_are_gathered_before_they_are_stored(spark, scratch):
    feed = load_tables(spark, dataset("sf0.001")).feed
    landed = by_arrival_day(feed.repartition(4), f"{scratch}/landed")
    assert landed.count() == feed.count()
    days = feed.select(F.to_date("received_at")).distinct().count()
    assert len(glob.glob(f"{scratch}/landed/arrived_on=*/*.parquet")) == days


def test_several_tasks_can_share_the_file_of_a_busy_day(spark, scratch):
    busy = spark.range(1_000_000).select(F.xxhash64("id").alias("user_id"), F.xxhash64("id", "id").alias("post_id"),
                                         F.lit("2026-03-02 10:00:00").cast("timestamp").alias("received_at"))
    assert by_arrival_day(busy, f"{scratch}/busy").count() == 1_000_000
    files = glob.glob(f"{scratch}/busy/arrived_on=2026-03-02/*.parquet")
    assert sum(pq.ParquetFile(file).num_row_groups for file in files) > len(files)
