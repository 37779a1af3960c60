"""The building blocks every metric starts from: counted rows and active user-days.

Two rules from the logs hold everywhere:

* A feed row counts when its action, trimmed and lower-cased, is ``view`` or ``like``.
  Other values (``share``, ``click``, empty, NULL) are not activity.
* Devices sometimes deliver a row twice. Rows identical in every column are one
  event wherever events are *counted*. Distinct-user metrics do not need the
  deduplication, so those paths skip it and read only the columns they use.

Copies are found by :func:`drop_delivery_copies`: rows are grouped on the user, the event
time and a fingerprint of the whole row, so the shuffle carries a few narrow keys plus the
columns a query goes on to use, not every raw column (city values can be long). Its
partial aggregate runs before the shuffle, so even a group of copies holding a large
share of the log collapses map-side and cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    is_counted_action,
    monday,
    normalized_action,
    ts_between_days,
    utc_day,
)


COPY_FINGERPRINT = ("_copy_h64", "_copy_h32", "_copy_nulls")


def row_fingerprint(rows: DataFrame) -> list:
    """Columns that tell rows apart unless they are identical in every column of ``rows``:
    64- and 32-bit hashes of the whole row and the mask of its NULL columns."""
    cols = [F.col(c) for c in rows.columns]
    nulls = sum((F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)),
                F.lit(0)).cast("long")
    h64, h32, mask = COPY_FINGERPRINT
    return [F.xxhash64(*cols).alias(h64), F.hash(*cols).alias(h32), nulls.alias(mask)]


def drop_delivery_copies(rows: DataFrame, keys: tuple[str, ...] = ("user_id", "ts"),
                         columns: list[str] | None = None, needed: dict[str, Column] | None = None) -> DataFrame:
    """Keep one row of every group of rows identical in every column.

    Rows are grouped on ``keys`` and a fingerprint of all columns: two 64- and 32-bit
    hashes of the row and a mask of its NULL columns (the hashes skip NULLs, so the mask
    keeps a value moved between a NULL and a non-NULL column from looking the same).
    Copies always share the group; distinct rows share one only if they agree on
    ``keys`` and collide on 96 hash bits.

    With ``columns`` the result has only ``keys`` and those columns, and the group is a
    plain ``distinct`` over them and the fingerprint (copies agree on every column), which
    runs as a hash aggregate. Without, every column is carried as the group's first value
    and Spark prunes those a query never reads from the shuffle.

    ``needed`` gives for some columns the part of their value that a query needs, such as the
    time bucket of ``ts``. It replaces the value after the fingerprint of the whole row is taken,
    so rows that differ in the rest of it stay apart, and the shuffle compresses better.
    """
    fingerprint = list(COPY_FINGERPRINT)
    tagged = rows.select("*", *row_fingerprint(rows)).withColumns(needed or {})
    if columns is None:
        return tagged.dropDuplicates([*keys, *fingerprint]).drop(*fingerprint)
    kept = list(dict.fromkeys([*keys, *columns]))
    return tagged.select(*kept, *fingerprint).distinct().drop(*fingerprint)


def counted_feed(feed: DataFrame, start=None, end=None, dedupe: bool = True,
                 columns: list[str] | None = None, needed: dict[str, Column] | None = None) -> DataFrame:
    """Feed rows that count as activity, with ``action`` normalized and a UTC ``day``.

    ``start``/``end`` (inclusive UTC days) restrict by event time before anything else,
    so the bound reaches the Parquet scan. With ``dedupe`` identical raw rows count once;
    the raw action is kept for that, since rows differing only in its spelling are not copies.
    ``columns`` names the raw columns a caller uses (``user_id``, ``ts`` and ``action``
    are always kept), which keeps the deduplication narrow, as does ``needed``
    (see :func:`drop_delivery_copies`).
    """
    rows = feed
    if start is not None or end is not None:
        rows = rows.where(ts_between_days("ts", start or "1970-01-01", end or "9999-12-30"))
    rows = rows.where(is_counted_action("action"))
    keep = None if columns is None else ["action", *columns]
    if dedupe:
        rows = drop_delivery_copies(rows, columns=keep, needed=needed)
    elif keep is not None:
        rows = rows.select(*dict.fromkeys(["user_id", "ts", *keep]))
    return rows.withColumn("action", normalized_action("action")).withColumn("day", utc_day("ts"))


def sent_messages(messages: DataFrame, start=None, end=None, dedupe: bool = True,
                  columns: list[str] | None = None, needed: dict[str, Column] | None = None) -> DataFrame:
    """Message rows with a UTC ``day``; identical rows once when ``dedupe``.

    ``columns`` names the raw columns a caller uses besides ``user_id`` and ``ts``, ``needed``
    the parts of them that are enough (see :func:`drop_delivery_copies`).
    """
    rows = messages
    if start is not None or end is not None:
        rows = rows.where(ts_between_days("ts", start or "1970-01-01", end or "9999-12-30"))
    if dedupe:
        rows = drop_delivery_copies(rows, columns=columns, needed=needed)
    elif columns is not None:
        rows = rows.select(*dict.fromkeys(["user_id", "ts", *columns]))
    return rows.withColumn("day", utc_day("ts"))


def day_level_rows(log: DataFrame, feed_log: bool, by: tuple[str, ...] = ("source",)) -> DataFrame:
    """A log reduced to one row per (user, UTC day, ``by``), shaped like the log.

    Rows keep ``user_id``, ``ts`` (the start of the UTC day), the ``by`` columns and, for
    the feed, ``action`` = view (only counted rows are kept). Every operator that only asks
    which users were active on which day -- overlap, growth, retention, stickiness --
    returns the same result on it as on the full log, so a report can reduce each log
    once and share the much smaller result between those sections.
    """
    rows = log.where(is_counted_action("action")) if feed_log else log
    days = rows.select("user_id", F.timestamp_micros(
        F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(86_400_000_000))).alias("ts"), *by).distinct()
    return days.withColumn("action", F.lit("view")) if feed_log else days


def active_days(events: DataFrame, *by: str) -> DataFrame:
    """Distinct ``(user_id, day, *by)`` rows of an event frame that has ``user_id`` and ``ts``."""
    return events.select("user_id", utc_day("ts").alias("day"), *by).distinct()


def feed_active_days(feed: DataFrame, *by: str, start=None, end=None) -> DataFrame:
    """Distinct user-days of counted feed activity (no deduplication needed)."""
    rows = feed
    if start is not None or end is not None:
        rows = rows.where(ts_between_days("ts", start or "1970-01-01", end or "9999-12-30"))
    return active_days(rows.where(is_counted_action("action")), *by)


def sender_active_days(messages: DataFrame, *by: str, start=None, end=None) -> DataFrame:
    """Distinct user-days of sending a message; receiving is not activity."""
    rows = messages
    if start is not None or end is not None:
        rows = rows.where(ts_between_days("ts", start or "1970-01-01", end or "9999-12-30"))
    return active_days(rows, *by)


def with_first_day(user_days: DataFrame) -> DataFrame:
    """Attach each user's first active day over all rows given, as ``first_day``.

    A window partitioned by user needs one shuffle of the (already distinct, small)
    user-days, instead of an aggregate plus a join that would shuffle them twice.
    Never put a lower date bound beneath this: the first day is over the whole history.
    """
    return user_days.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))


def first_seen(feed: DataFrame) -> DataFrame:
    """Each feed user's first active day and the Monday of that day's week."""
    first = (feed.where(is_counted_action("action"))
             .groupBy("user_id").agg(F.min(utc_day("ts")).alias("first_day")))
    return first.select("user_id", "first_day", monday("first_day").alias("first_week"))
