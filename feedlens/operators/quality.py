"""Validation of the raw logs: clean events, quarantined rows, data-quality counts.

Each raw row is either a clean event or a quarantined row with a reason. Duplicate
deliveries (rows identical in every column) collapse to one in both outputs. All of it
is one ``distinct`` over the raw columns plus per-row expressions.

The outputs are written partitioned by event day, so rows are dealt over tasks in order of their day:
each task then holds at most about one day and writes few files. A day that needs several tasks is split by
(user_id, ts), so a very active user is still split by time. Copies meet in one task, and the ``distinct``
needs no shuffle of its own. The number of tasks grows with the rows, so that a task holds as many of them in
a large log as in a small one. The rows of each day, counted first, say which tasks it gets; that reads
one column, where a range partitioning would read whole rows for its sample.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import bucket_start, is_counted_action, normalized_action, utc_day
from feedlens.functions.hashing import uniform
from feedlens.operators.activity import COPY_FINGERPRINT, row_fingerprint

ROWS_PER_TASK = 250_000
FEED_COLUMNS = ["user_id", "post_id", "action", "ts", "received_at", "event_date", "gender", "age",
                "country", "city", "os", "source", "exp_group"]
MESSAGE_COLUMNS = ["user_id", "receiver_id", "ts", "received_at", "event_date", "gender", "age",
                   "country", "city", "os", "source"]


def feed_rejection_reason() -> F.Column:
    """Why a raw feed row is not a clean event, or NULL when it is one."""
    return (F.when(~F.coalesce(is_counted_action("action"), F.lit(False)), F.lit("unknown_action"))
            .when(F.col("post_id").isNull(), F.lit("missing_post")))


def _once_by_day(rows: DataFrame) -> DataFrame:
    day = F.coalesce(F.unix_date("event_date"), F.lit(0))
    days = sorted(rows.groupBy(day.alias("day")).agg(F.count("*").alias("rows")).collect(), key=lambda d: d.day)
    total = sum(d.rows for d in days)
    tasks = 8 + total // ROWS_PER_TASK
    ends = accumulate(d.rows for d in days)
    places = [(d.day, tasks * (end - d.rows) / total, tasks * d.rows / total) for d, end in zip(days, ends)]
    dealt = rows.join(F.broadcast(rows.sparkSession.createDataFrame(places, "day int, first_task double, tasks double")),
                      day == F.col("day"), "left")
    task = F.floor(F.col("first_task") + F.col("tasks") * uniform(0, "user_id", "ts")).cast("int")
    return dealt.select(*rows.columns, task.alias("task")).repartitionById(tasks, "task").distinct().drop("task")


def _with_status(judged: DataFrame) -> DataFrame:
    return judged.withColumn("status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))


def validated_feed(feed: DataFrame) -> DataFrame:
    """Every distinct raw feed row, judged: ``status`` clean or quarantine, and a ``reason``.

    Clean rows carry the normalized action (so rows differing only in its spelling become
    one event); quarantined rows keep the row as given. Both keep every other column and
    the UTC ``event_date`` of ``ts``.
    """
    reason = feed_rejection_reason()
    tagged = feed.select(
        *[F.when(reason.isNull(), normalized_action("action")).otherwise(F.col("action")).alias("action")
          if c == "action" else F.col(c) for c in feed.columns],
        utc_day("ts").alias("event_date"), reason.alias("reason"))
    return _with_status(_once_by_day(tagged.select(*FEED_COLUMNS, "reason")))


def validated_messages(messages: DataFrame) -> DataFrame:
    """Every distinct raw message row with ``status`` clean, or quarantine when it has no receiver."""
    reason = F.when(F.col("receiver_id").isNull(), F.lit("missing_receiver"))
    tagged = messages.select(*messages.columns, utc_day("ts").alias("event_date"), reason.alias("reason"))
    return _with_status(_once_by_day(tagged.select(*MESSAGE_COLUMNS, "reason")))


def validate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed log into (clean events, quarantined rows with ``reason``)."""
    rows = validated_feed(feed)
    return (rows.where(F.col("status") == "clean").select(*FEED_COLUMNS),
            rows.where(F.col("status") == "quarantine").drop("status"))


def validate_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw message log into (clean messages, rows without receiver)."""
    rows = validated_messages(messages)
    return (rows.where(F.col("status") == "clean").select(*MESSAGE_COLUMNS),
            rows.where(F.col("status") == "quarantine").drop("status"))


def ingest_quality_report(feed: DataFrame, late_after_minutes: int = 60) -> DataFrame:
    """Raw feed rows per (event_date, outcome): duplicate, unknown_action, missing_post, late, clean.

    Each row gets the first matching outcome. Of a group of identical rows one copy is
    judged on its content and the others are ``duplicate``. Every row is judged where it
    is read; one aggregate on (user, event time, row fingerprint, outcome) then gives every
    group's size, so the shuffle carries those narrow keys rather than the raw columns, and
    its partial step collapses copies before the shuffle.
    """
    late = F.col("received_at") > F.col("ts") + F.make_dt_interval(mins=F.lit(late_after_minutes))
    outcome = (F.when(~F.coalesce(is_counted_action("action"), F.lit(False)), F.lit("unknown_action"))
               .when(F.col("post_id").isNull(), F.lit("missing_post"))
               .when(late, F.lit("late"))
               .otherwise(F.lit("clean")))
    judged = feed.select("user_id", "ts", outcome.alias("outcome"), *row_fingerprint(feed))
    groups = (judged.groupBy("user_id", "ts", *COPY_FINGERPRINT, "outcome")
              .agg(F.count("*").alias("_copies")))
    per_group = groups.select(
        utc_day("ts").alias("event_date"),
        F.explode(F.array(
            F.struct(F.col("outcome"), F.lit(1).cast("long").alias("rows")),
            F.struct(F.lit("duplicate").alias("outcome"), (F.col("_copies") - 1).alias("rows")),
        )).alias("o"))
    return (per_group.groupBy("event_date", F.col("o.outcome").alias("outcome"))
            .agg(F.sum("o.rows").cast("long").alias("rows"))
            .where(F.col("rows") > 0))


def profile_conflicts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users whose os, age or gender differs across their rows in either log.

    Rows first collapse to distinct (user, os, age, gender) profiles with their time
    span, so the distinct counts per user run over a handful of rows each.
    """
    cols = ["user_id", "os", "age", "gender", "ts"]
    rows = feed.select(*cols).unionByName(messages.select(*cols))
    profiles = rows.groupBy("user_id", "os", "age", "gender").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    per_user = profiles.groupBy("user_id").agg(
        F.count_distinct("os").alias("os_values"), F.count_distinct("age").alias("age_values"),
        F.count_distinct("gender").alias("gender_values"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return per_user.where((F.col("os_values") > 1) | (F.col("age_values") > 1) | (F.col("gender_values") > 1))


def touched_buckets(feed: DataFrame, messages: DataFrame, cutoff, bucket_minutes: int = 15,
                    by: list[str] | None = None) -> DataFrame:
    """(bucket, ``by``) keys holding rows that arrived after ``cutoff`` but happened before it."""
    from feedlens.functions.columns import ts_lit

    by = list(by if by is not None else ["os"])
    late = (F.col("received_at") > ts_lit(cutoff)) & (F.col("ts") < ts_lit(cutoff))
    keys = [bucket_start("ts", bucket_minutes).alias("ts"), *by]
    return feed.where(late).select(*keys).unionByName(messages.where(late).select(*keys)).distinct()
