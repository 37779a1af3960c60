"""A calendar of active days as bit maps, from which any retention figure follows without the logs.

A row has the active days of one user under one service and source within nine weeks, one bit a
day. Merging is a bitwise or, so rows can be added in any order and any number of times. Blocks
begin on a Monday: whether a user came back after n days is one bit, after n weeks seven of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import is_counted_action, percent, utc_day

KEYS = ["service", "user_id", "source", "block"]
DAYS = 63  # of a block: nine weeks, which leaves the sign bit alone
_MONDAY = 3  # days from a Monday to 1970-01-01


def _number(day: Column) -> Column:
    """Days since the Monday before 1970-01-01."""
    return F.unix_date(day) + _MONDAY


def _date(number: Column) -> Column:
    return F.date_from_unix_date((number - _MONDAY).cast("int"))


def _block(number: Column) -> Column:
    return F.floor(number / DAYS).cast("int")


def activity_calendar(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The calendar of all counted feed rows and sent messages."""
    seen = feed.where(is_counted_action("action")).select(F.lit("feed").alias("service"), "user_id", "source", "ts")
    sent = messages.select(F.lit("message").alias("service"), "user_id", "source", "ts")
    number = _number(utc_day("ts"))
    return merged(seen.unionByName(sent).select(
        "service", "user_id", "source", _block(number).alias("block"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(DAYS))).alias("days")))


def merged(*calendars: DataFrame) -> DataFrame:
    """One calendar with the active days of all."""
    rows = calendars[0]
    for more in calendars[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(*KEYS).agg(F.bit_or("days").alias("days"))


def _day_numbers() -> Column:
    """Numbers of the days whose bits are set, in order."""
    inside = F.filter(F.sequence(F.lit(0), F.lit(DAYS - 1)), lambda i: F.getbit("days", i) == 1)
    return F.transform(inside, lambda i: F.col("block") * DAYS + i)


def active_dates(calendar: DataFrame) -> DataFrame:
    """One row per service, user and source with all its active ``days``, earliest first."""
    blocks = calendar.select(*KEYS, F.transform(_day_numbers(), _date).alias("dates"))
    return (blocks.groupBy("service", "user_id", "source")
            .agg(F.array_sort(F.flatten(F.collect_list("dates"))).alias("days")))


def as_log(calendar: DataFrame, service: str) -> DataFrame:
    """The calendar of a service in the shape of its log, one row per user, day and source.

    Operators that ask who was active when (cohorts, lifecycle, stickiness, growth) give the same
    rows on it as on the log.
    """
    days = calendar.where(F.col("service") == service).select("user_id", "source", F.explode(_day_numbers()).alias("number"))
    return days.select("user_id", "source", F.lit("view").alias("action"),
                       F.timestamp_seconds((F.col("number") - _MONDAY) * F.lit(86_400).cast("long")).alias("ts"))


def _with_start(calendar: DataFrame, service: str) -> DataFrame:
    """Rows of a service with the number of the user's first active day, under any source."""
    lowest = F.bit_count(F.bitwise_not("days").bitwiseAND(F.col("days") - 1))
    return calendar.where(F.col("service") == service).withColumn(
        "first", F.min(F.col("block") * DAYS + lowest).over(Window.partitionBy("user_id")))


def _active(first: Column, length: int) -> Column:
    """Whether a row has one of the ``length`` days from ``first`` on; they lie in one block."""
    days = F.call_function("shiftright", F.col("days"), F.pmod(first, F.lit(DAYS)).cast("int"))
    return (_block(first) == F.col("block")) & (days.bitwiseAND(F.lit((1 << length) - 1).cast("long")) != 0)


def _returned(rows: DataFrame, start: Column, later: Column, length: int, cohort: Column) -> DataFrame:
    """Cohort and returners per ``start`` and source; those of a cohort are active in the days from ``later`` on."""
    per_user = rows.groupBy("user_id", "source", start.alias("start")).agg(
        F.bool_or(cohort).alias("in_cohort"), F.bool_or(_active(later, length)).alias("returned"))
    return (per_user.where("in_cohort").groupBy("start", "source")
            .agg(F.count("*").alias("cohort"), F.count_if("returned").alias("returned")))


def day_n_retention(calendar: DataFrame, n: int = 10, service: str = "feed") -> DataFrame:
    """Share of each start day's users, per source, who are active exactly ``n`` days later."""
    first = F.col("first")
    cells = _returned(_with_start(calendar, service), first, first + n, 1, F.lit(True)).where("returned > 0")
    return cells.select(_date(F.col("start")).alias("start_date"), _date(F.col("start") + n).alias("day"), "source",
                        percent("returned", "cohort").alias("retention"))


def week_n_retention(calendar: DataFrame, n: int = 1, service: str = "feed") -> DataFrame:
    """Share of each start week's users, per source, who are active in the ``n``-th week after it."""
    week = F.col("first") - F.pmod("first", F.lit(7))
    cells = _returned(_with_start(calendar, service), week, week + 7 * n, 7, F.lit(True)).where("returned > 0")
    return cells.select(_date(F.col("start")).alias("start_week"), _date(F.col("start") + 7 * n).alias("week"), "source",
                        percent("returned", "cohort").alias("retention"))


def next_day_retention(calendar: DataFrame, start, end) -> DataFrame:
    """Day-1 retention of feed and messenger side by side per return day and source.

    A user belongs to the cohorts of the sources of their first day.
    """
    first, sides = F.col("first"), []
    for service in ("feed", "message"):
        cells = _returned(_with_start(calendar, service), first, first + 1, 1, _active(first, 1))
        sides.append(cells.select(_date(F.col("start") + 1).alias("day"), "source", percent("returned", "cohort").alias("retention"))
                     .where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias(service))
    feed, message = sides
    return feed.join(message, (F.col("feed.day") == F.col("message.day")) & F.col("feed.source").eqNullSafe(F.col("message.source"))).select(
        "feed.day", "feed.source", F.col("feed.retention").alias("feed_retention"), F.col("message.retention").alias("message_retention"))
