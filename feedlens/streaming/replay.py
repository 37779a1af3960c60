"""Bucket metrics from stored logs, streamed in the order in which their rows arrived.

Read as one file, a log is a single micro-batch and no row can come too late. Here a stream of
announcements, one per day of arrival, has one day for each micro-batch, which reads its rows
from both logs. A bucket closes once both logs have shown a row well after its end; it is then emitted once, and rows
that come later are dropped. The counts of users in open buckets are handed on from day to day, so a day reads no
older ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions.columns import MICROS_PER_MINUTE, is_counted_action, utc_day
from feedlens.operators.buckets import bucket_totals, user_buckets
from feedlens.sources.arrivals import arrived
from feedlens.sources.sinks import overwrite_partitions, read_table, table_exists


def closing_times(feed: DataFrame, messages: DataFrame, lateness_minutes: int = 2) -> dict[dt.date, int]:
    """For each UTC day of arrival, up to when its rows close buckets, in microseconds.

    Buckets are closed up to the latest event that both logs have shown, less the lateness.
    """
    logs = feed.where(is_counted_action("action")), messages
    latest = logs[0].select("received_at", "ts", F.lit(0).alias("log")).unionByName(logs[1].select("received_at", "ts", F.lit(1).alias("log")))
    rows = latest.groupBy(utc_day("received_at").alias("day"), "log").agg(F.max(F.unix_micros("ts")).alias("latest")).collect()
    shown, out = [0, 0], {}
    for row in sorted(rows):
        shown[row.log] = max(shown[row.log], row.latest)
        out[row.day] = min(shown) - lateness_minutes * MICROS_PER_MINUTE
    return out


def take_in_day(feed: DataFrame, messages: DataFrame, path: str, day: dt.date, before: dt.date | None, closed: int,
                closes: int, bucket_minutes: int = 15) -> None:
    """Add the arrivals of ``day`` to the buckets that end after ``closed``, and emit those that end by ``closes``.

    The day ``before`` has left the counts of the buckets that were still open.
    """
    spark, size = feed.sparkSession, bucket_minutes * MICROS_PER_MINUTE
    end = F.unix_micros("ts") + size
    users = user_buckets(arrived(feed, day, day), arrived(messages, day, day), bucket_minutes).where(end > closed)
    still_open, complete = (f"{path}/users/taken_on={d}/is_open={o}" for d, o in ((before, "true"), (day, "false")))
    if before is not None and table_exists(spark, still_open, users.schema):
        users = users.unionByName(read_table(spark, still_open, users.schema))
    overwrite_partitions(users.withColumns({"taken_on": F.lit(day), "is_open": end > closes}), f"{path}/users", ["taken_on", "is_open"])
    if table_exists(spark, complete, users.schema):
        emitted = bucket_totals(read_table(spark, complete, users.schema)).where("dau_feed > 0 and dau_mess > 0").withColumn("closed_on", F.lit(day))
        overwrite_partitions(emitted.coalesce(1), f"{path}/buckets", ["closed_on"])


def replay_bucket_metrics(feed: DataFrame, messages: DataFrame, path: str, checkpoint: str, bucket_minutes: int = 15,
                          lateness_minutes: int = 2) -> DataFrame:
    """Stream both logs by UTC day of arrival and return the buckets emitted so far.

    A bucket closes when both logs have shown a row ``lateness_minutes`` after its end. What a day adds and emits are
    partitions of its own, so a restart, which repeats at most the last day, emits no bucket again. Arrival
    days that follow later are taken in by another call.
    """
    spark = feed.sparkSession
    closing = closing_times(feed, messages, lateness_minutes)
    days = sorted(closing)
    known = 0
    if table_exists(spark, f"{path}/announced", schemas.ANNOUNCED_DAYS):
        known = read_table(spark, f"{path}/announced", schemas.ANNOUNCED_DAYS).count()
    if days[known:]:
        new = spark.createDataFrame([(d,) for d in days[known:]], schemas.ANNOUNCED_DAYS).withColumn("file", F.col("day"))
        new.coalesce(1).write.mode("append").partitionBy("file").parquet(f"{path}/announced")

    def on_batch(_: DataFrame, number: int) -> None:
        day, before = days[number], days[number - 1] if number else None
        take_in_day(feed, messages, path, day, before, closing.get(before, 0), closing[day], bucket_minutes)

    # Files may be listed in any order, so the number of the batch says which day is next.
    (spark.readStream.schema(schemas.ANNOUNCED_DAYS).option("maxFilesPerTrigger", 1).parquet(f"{path}/announced")
     .writeStream.foreachBatch(on_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    if not table_exists(spark, f"{path}/buckets", schemas.BUCKET_METRICS):
        return spark.createDataFrame([], schemas.BUCKET_METRICS)
    return read_table(spark, f"{path}/buckets", schemas.BUCKET_METRICS).drop("closed_on")
