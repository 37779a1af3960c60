"""The logs by the day on which their rows arrived, for jobs that take them in as they come.

Logs land in arrival order, so a filter on ``received_at`` reads only a part of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from feedlens.functions.columns import date_lit, to_date, ts_between_days, utc_day
from feedlens.sources.sinks import overwrite_partitions, read_table

DAY = dt.timedelta(days=1)
ROW_GROUP_BYTES = 4 << 20  # the least that Spark gives to a task of a scan


def arrival_periods(*logs: DataFrame, daily_from=None) -> list[tuple[dt.date, dt.date]]:
    """Inclusive periods of UTC arrival days that together hold every row of ``logs``, in order.

    Each is one day, but for the days before ``daily_from``, which are the history that a
    new table or stream starts from and form one period.
    """
    ends = [log.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first() for log in logs]
    known = [dt.date(1970, 1, 1) + DAY * (t // 86_400_000_000) for end in ends for t in end if t is not None]
    if not known:
        return []
    first, last = min(known), max(known)
    start = first if daily_from is None else min(max(first, to_date(daily_from)), last + DAY)
    history = [(first, start - DAY)] if start > first else []
    return history + [(start + DAY * n, start + DAY * n) for n in range((last - start).days + 1)]


def by_arrival_day(log: DataFrame, path: str) -> DataFrame:
    """``log`` stored at ``path`` in partitions by UTC day of arrival, for jobs that go through it day by day.

    Each day then reads its own files only. Rows are dealt by day in parts of moderate size, so that no
    task has to sort a large part of the log. A task reads whole row groups, so small ones let all cores share the
    file of a busy day. Days present in ``log`` are replaced.
    """
    by_day = log.withColumn("arrived_on", utc_day("received_at")).hint("rebalance", "arrived_on")
    overwrite_partitions(by_day, path, ["arrived_on"], **{"parquet.block.size": ROW_GROUP_BYTES})
    return read_table(log.sparkSession, path, StructType([*log.schema.fields, StructField("arrived_on", DateType())]))


def arrived(log: DataFrame, first, last) -> DataFrame:
    """Rows of ``log`` that arrived on a UTC day from ``first`` to ``last``."""
    if "arrived_on" in log.columns:
        return log.where(F.col("arrived_on").between(date_lit(first), date_lit(last))).drop("arrived_on")
    return log.where(ts_between_days("received_at", first, last))
