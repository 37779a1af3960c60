"""Scheduled jobs: ingestion, the daily summary, the morning feed report, the anomaly check
and the repair of history after late arrivals.

Every job takes explicit dates (never the wall clock) and output folders, writes with
dynamic partition overwrite so a rerun or a retry after a failure leaves exactly one
copy of its days, and returns the stored result read back from the table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from feedlens import schemas
from feedlens.functions.columns import bucket_start, date_lit, to_date, ts_between_days, ts_lit, utc_day, utc_minute_key
from feedlens.operators import anomaly, calendar, rolling
from feedlens.operators.activity import counted_feed, sent_messages
from feedlens.operators.audience import all_posts, daily_feed_kpis, post_index
from feedlens.operators.buckets import bucket_totals, user_buckets
from feedlens.operators.quality import (
    FEED_COLUMNS,
    MESSAGE_COLUMNS,
    touched_buckets,
    validated_feed,
    validated_messages,
)
from feedlens.operators.summary import SUMMARY_COLUMNS, daily_summary, smallest_profiles, user_profiles
from feedlens.session import materialize
from feedlens.sources.arrivals import arrived
from feedlens.sources.sinks import ensure_table, export_csv, overwrite_partitions, read_table
from feedlens.sources.versions import read_version, replace_version


# ---------------------------------------------------------------- ingestion

def ingest_feed_actions(feed: DataFrame, table_path: str) -> DataFrame:
    """Validate raw feed rows and store them in a table partitioned by event day.

    Column ``status`` tells clean events from quarantined ones, which carry their reason. What a
    UTC day of arrival adds to an event day is a partition of its own. ``feed`` can hold any whole
    days of arrival, in any order; repeating one after a stop replaces just what it had added, and
    nothing stored before is rewritten. Returns the clean events.
    """
    return _ingested(validated_feed(feed), table_path).select(*FEED_COLUMNS)


def ingest_message_actions(messages: DataFrame, table_path: str) -> DataFrame:
    """Validate and store raw message rows likewise; rows without receiver are quarantined."""
    return _ingested(validated_messages(messages), table_path).select(*MESSAGE_COLUMNS)


def _ingested(rows: DataFrame, table_path: str) -> DataFrame:
    """Store validated rows and return the table's clean events."""
    overwrite_partitions(rows.withColumn("arrival_day", utc_day("received_at")), table_path, ["event_date", "arrival_day"])
    return read_ingested(rows.sparkSession, table_path, "clean")


def read_ingested(spark: SparkSession, table_path: str, status: str = "clean") -> DataFrame:
    """The clean events (``status="clean"``) or the quarantined rows of an ingested table."""
    return spark.read.parquet(table_path).where(F.col("status") == status)


# ---------------------------------------------------------------- daily summary

def write_daily_summary(summary: DataFrame, table_path: str) -> None:
    """Create the summary table if missing and replace the partitions of the days in ``summary``."""
    spark = summary.sparkSession
    ensure_table(spark, table_path, schemas.DAILY_SUMMARY, ["event_date"])
    overwrite_partitions(summary.select(*SUMMARY_COLUMNS), table_path, ["event_date"])


def read_daily_summary(spark: SparkSession, table_path: str, start=None, end=None) -> DataFrame:
    df = read_table(spark, table_path, schemas.DAILY_SUMMARY)
    if start is not None:
        df = df.where(F.col("event_date") >= date_lit(start))
    if end is not None:
        df = df.where(F.col("event_date") <= date_lit(end))
    return df.select(*SUMMARY_COLUMNS)


def daily_summary_job(feed: DataFrame, messages: DataFrame, day, table_path: str,
                      profiles: DataFrame | None = None) -> DataFrame:
    """The daily job: user facts of ``day`` rolled up by os, gender and age, written as that
    day's partition of the summary table; returns the stored rows of the day. With the stored
    ``profiles`` of :func:`update_user_profiles` it reads one day of each log."""
    write_daily_summary(daily_summary(feed, messages, day, profiles=profiles), table_path)
    return read_daily_summary(feed.sparkSession, table_path, day, day)


def export_daily_summary_csv(feed: DataFrame, messages: DataFrame, day, table_path: str,
                             csv_path: str) -> DataFrame:
    """Run the daily job for ``day`` and publish that day's rows as a CSV file with a header."""
    rows = daily_summary_job(feed, messages, day, table_path)
    export_csv(rows.orderBy("dimension", "dimension_value"), csv_path)
    from feedlens.sources.sinks import read_csv

    return read_csv(feed.sparkSession, csv_path, schemas.DAILY_SUMMARY)


# ---------------------------------------------------------------- user days

def update_user_days(feed: DataFrame, messages: DataFrame, table_path: str, first, last=None) -> None:
    """Take the rows that arrived from ``first`` to ``last`` into the table of users' daily activity.

    The daily run takes in one arrival day; a longer period fills a new table. Late rows
    belong to the day of their event. What an arrival day adds to a day is a partition of its
    own there: nothing stored is read or rewritten, other days stay untouched, and taking an
    arrival day in again replaces what it had added. Delivery copies agree in their arrival
    time, so each arrival day can drop its own.
    """
    new_feed, new_messages = (arrived(log, first, last or first) for log in (feed, messages))
    keys = ["day", "user_id", "source", utc_day("received_at").alias("arrival_day")]
    seen = counted_feed(new_feed, columns=["source", "received_at"]).select(*keys, "action")
    sent = sent_messages(new_messages, columns=["source", "received_at"]).select(*keys, F.lit("message").alias("action"))
    added = seen.unionByName(sent).groupBy("day", "arrival_day", "user_id", "source").agg(
        *[F.count_if(F.col("action") == a).alias(f"{a}s") for a in ("view", "like", "message")])
    overwrite_partitions(added, table_path, ["day", "arrival_day"])


def read_user_days(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per day, user and source with views, likes and messages of all arrivals so far."""
    return (read_table(spark, table_path, schemas.USER_DAYS).groupBy("day", "user_id", "source")
            .agg(*[F.sum(c).alias(c) for c in ("views", "likes", "messages")]))


# ---------------------------------------------------------------- one row per user, kept current

def update_activity_calendar(feed: DataFrame, messages: DataFrame, table_path: str, first, last=None) -> None:
    """Merge the rows that arrived from ``first`` to ``last`` into the calendar of active days.

    Late rows add their own day. Periods can come in any order, overlap and be taken in again.
    """
    new = calendar.activity_calendar(*(arrived(log, first, last or first) for log in (feed, messages)))
    replace_version(calendar.merged(read_activity_calendar(feed.sparkSession, table_path), new), table_path)


def read_activity_calendar(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored calendar, for the functions of ``operators.calendar``."""
    return read_version(spark, table_path, schemas.ACTIVITY_CALENDAR)


def update_user_profiles(feed: DataFrame, messages: DataFrame, table_path: str, first, last=None) -> None:
    """Merge the rows that arrived from ``first`` to ``last`` into the smallest profile of each user.

    Periods can come in any order, overlap and be taken in again.
    """
    new = smallest_profiles(user_profiles(*(arrived(log, first, last or first) for log in (feed, messages))))
    stored = read_user_profiles(feed.sparkSession, table_path)
    replace_version(smallest_profiles(stored.unionByName(new)), table_path)


def read_user_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored profiles as :func:`smallest_profiles` gives them."""
    return read_version(spark, table_path, schemas.USER_PROFILES)


def update_audience_sketches(feed: DataFrame, messages: DataFrame, table_path: str, first, last=None) -> None:
    """Merge the rows that arrived from ``first`` to ``last`` into the daily sketches of users.

    Periods can come in any order, overlap and be taken in again.
    """
    new = rolling.daily_sketches(*(arrived(log, first, last or first) for log in (feed, messages)))
    stored = read_audience_sketches(feed.sparkSession, table_path)
    replace_version(rolling.united(stored.unionByName(new)), table_path)


def read_audience_sketches(spark: SparkSession, table_path: str) -> DataFrame:
    """One sketch per day and service, for ``operators.rolling``."""
    return read_version(spark, table_path, schemas.AUDIENCE_SKETCHES)


# ---------------------------------------------------------------- counts by day of arrival

def update_post_index(feed: DataFrame, table_path: str, first, last=None) -> None:
    """Take the rows that arrived from ``first`` to ``last`` into the index of posts.

    What an arrival day adds is a partition of its own, which taking the day in again replaces.
    """
    overwrite_partitions(post_index(arrived(feed, first, last or first)), table_path, ["arrival_day"])


def read_post_index(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per post with its first day, views and likes over all arrivals so far."""
    return all_posts(read_table(spark, table_path, schemas.POST_INDEX))


def update_bucket_history(feed: DataFrame, messages: DataFrame, table_path: str, first, last=None,
                          bucket_minutes: int = 15) -> None:
    """Take the rows that arrived from ``first`` to ``last`` into the history of bucket metrics.

    The counts of users that an arrival day adds to an event day are a partition of their own,
    which taking the arrival day in again replaces. From these, the totals of the event days with new
    rows are made anew; other days stay untouched. A run that stopped in between is repeated.
    """
    spark = feed.sparkSession
    added = user_buckets(*(arrived(log, first, last or first) for log in (feed, messages)), bucket_minutes)
    added = materialize(added.withColumn("bucket_date", utc_day("ts")))
    overwrite_partitions(added, f"{table_path}/users", ["bucket_date", "arrival_day"])
    days = [r.bucket_date for r in added.select("bucket_date").distinct().collect()]
    if days:
        users = read_table(spark, f"{table_path}/users", schemas.USER_BUCKETS).where(F.col("bucket_date").isin(days))
        totals = bucket_totals(users).withColumn("bucket_date", utc_day("ts"))
        overwrite_partitions(totals.repartition("bucket_date"), f"{table_path}/totals", ["bucket_date"])


def read_bucket_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Metrics of every bucket and os over all arrivals so far."""
    stored = StructType([*schemas.BUCKET_METRICS.fields, StructField("bucket_date", DateType())])
    return read_table(spark, f"{table_path}/totals", stored).drop("bucket_date")


# ---------------------------------------------------------------- morning feed report

def feed_report_job(feed: DataFrame, as_of, table_path: str, days: int = 7) -> DataFrame:
    """Yesterday's feed KPIs and those of the ``days`` days ending yesterday, stored per ``as_of``.

    The report is a partition keyed by the run date; a rerun for the same ``as_of``
    replaces it.
    """
    run_date = to_date(as_of)
    yesterday = run_date - dt.timedelta(days=1)
    first = yesterday - dt.timedelta(days=days - 1)
    report = (daily_feed_kpis(feed, first, yesterday)
              .withColumn("is_yesterday", F.col("day") == date_lit(yesterday))
              .withColumn("report_date", date_lit(run_date)))
    overwrite_partitions(report, table_path, ["report_date"])
    stored = feed.sparkSession.read.schema(
        StructType([*schemas.FEED_REPORT.fields, StructField("report_date", DateType())])).parquet(table_path)
    return (stored.where(F.col("report_date") == date_lit(run_date))
            .select("day", "dau", "views", "likes", "ctr", "is_yesterday"))


# ---------------------------------------------------------------- anomaly check

def anomaly_check(feed: DataFrame, messages: DataFrame, as_of, bucket_minutes: int = 15,
                  a: float = 3.0, up: float = 0.6, low: float = 1.5, fill_gaps: bool = False,
                  history: DataFrame | None = None) -> DataFrame:
    """The latest closed bucket of every metric and os, with its blended band and flag.

    With the stored ``history`` of :func:`update_bucket_history` the logs are not read.
    Columns: metric, os, ts, value, lower, upper, is_anomaly, deviation, message.
    """
    buckets = _recent_buckets(feed, messages, as_of, bucket_minutes, fill_gaps, history)
    series = anomaly.metric_series(buckets)
    bands = anomaly.ensemble_band(series, a, up, low, bucket_minutes)
    flags = anomaly.detect_anomalies(bands)
    return anomaly.with_alert_text(flags).select(
        "metric", "os", "ts", "value", "lower", "upper", "is_anomaly", "deviation", "message")


def _recent_buckets(feed: DataFrame, messages: DataFrame, as_of, bucket_minutes: int, fill_gaps: bool,
                    history: DataFrame | None) -> DataFrame:
    if history is not None:
        return anomaly.stored_bucket_metrics(history, as_of, bucket_minutes, fill_gaps=fill_gaps)
    return anomaly.bucket_metrics(feed, messages, as_of, bucket_minutes, fill_gaps=fill_gaps)


def anomaly_alert_job(feed: DataFrame, messages: DataFrame, as_of, alerts_path: str,
                      bucket_minutes: int = 15, history: DataFrame | None = None) -> DataFrame:
    """Check the latest closed bucket of every metric and os and store the checks under its time.

    Run every ``bucket_minutes`` a little after the bucket closes. Buckets in which a service is
    silent count as zeros, so an outage raises an alert. Only the partition of the latest closed
    bucket is written: a rerun replaces it and earlier ones stay. Flagged rows are the alerts. With
    the stored bucket ``history`` the logs are not read.
    """
    latest = bucket_start(ts_lit(as_of), bucket_minutes) - F.expr(f"INTERVAL {int(bucket_minutes)} MINUTES")
    checked = anomaly_check(feed, messages, as_of, bucket_minutes, fill_gaps=True, history=history).where(F.col("ts") == latest)
    checked = materialize(checked.withColumn("bucket_ts", utc_minute_key("ts")))
    overwrite_partitions(checked, alerts_path, ["bucket_ts"])
    return checked.drop("bucket_ts")


def outage_alert_job(feed: DataFrame, messages: DataFrame, as_of, alerts_path: str, bucket_minutes: int = 15,
                     a: float = 3.0, up: float = 0.6, low: float = 1.5, history: DataFrame | None = None) -> DataFrame:
    """Check the latest closed bucket so that the outage of a whole service always alerts.

    Silent buckets count as zeros; those without views have no CTR and leave that series. A
    metric is ``silent`` when its log shows no row in the bucket under any os, and alerts then
    even where a band is missing. The checks are stored with their deviation as the
    bucket's partition, which a rerun replaces; ``alert`` marks the alerts among them. With the stored
    bucket ``history`` the logs are not read.
    """
    latest = bucket_start(ts_lit(as_of), bucket_minutes) - F.expr(f"INTERVAL {int(bucket_minutes)} MINUTES")
    buckets = _recent_buckets(feed, messages, as_of, bucket_minutes, True, history)
    series = anomaly.metric_series(buckets).where(F.col("value").isNotNull())
    bands = anomaly.ensemble_band(series, a, up, low, bucket_minutes).where(F.col("ts") == latest)
    same_log = Window.partitionBy(F.col("metric").isin("dau_mess", "messages"))
    checked = bands.withColumn("silent", F.max("value").over(same_log) == 0)
    alert = F.col("silent") | anomaly.outside("value", F.col("lower"), F.col("upper"))
    checked = anomaly.with_alert_text(checked.withColumn("is_anomaly", alert)).withColumnRenamed("is_anomaly", "alert")
    checked = materialize(checked.withColumn("bucket_ts", utc_minute_key("ts")))
    overwrite_partitions(checked, alerts_path, ["bucket_ts"])
    return checked.select("ts", "metric", "os", "value", "lower", "upper", "silent", "alert")


# ---------------------------------------------------------------- repair of history

def late_arrival_repair(feed: DataFrame, messages: DataFrame, cutoff, history_path: str | None = None,
                        bucket_minutes: int = 15) -> DataFrame:
    """Recompute the bucket metrics of every bucket that received rows after ``cutoff``.

    A stream drops rows that arrive after their bucket was emitted; this batch pass puts
    them back. Touched buckets are found from rows with ``received_at`` after the cut-off
    (a filter the Parquet scan prunes well, since logs land in arrival order), then the metrics
    of their whole days are recomputed over all rows, late ones included. With ``history_path``
    these days of the stored bucket history are replaced, so untouched buckets stay in it.
    """
    keys = materialize(touched_buckets(feed, messages, cutoff, bucket_minutes))
    days = sorted(r.day for r in keys.select(utc_day("ts").alias("day")).distinct().collect())
    if not days:
        return feed.sparkSession.createDataFrame([], schemas.BUCKET_METRICS)
    touched = reduce(Column.__or__, (ts_between_days("ts", day, day) for day in days))
    full = materialize(anomaly.history_bucket_metrics(feed.where(touched), messages.where(touched), bucket_minutes=bucket_minutes))
    if history_path is not None:
        overwrite_partitions(full.withColumn("bucket_date", utc_day("ts")), history_path, ["bucket_date"])
    cond = (full.ts == keys.ts) & full.os.eqNullSafe(keys.os)
    return full.join(keys, cond, "left_semi")
