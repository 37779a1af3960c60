"""Cohorts, retention, lifecycle, stickiness and audience-drop diagnosis.

All retention operators share one core: distinct (user, day, source) rows, with each
user's first day attached by a window partitioned by user. From there every cohort
measure is a count over small, already-distinct rows, so no step ever holds more than
one user's days in a group and no cohort is collected anywhere.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    date_lit,
    is_counted_action,
    monday,
    month_start,
    percent,
    to_date,
    ts_between_days,
    ts_lit,
    utc_day,
)
from feedlens.operators.activity import feed_active_days, sender_active_days, with_first_day
from feedlens.session import materialize


def _feed_rows(feed: DataFrame) -> DataFrame:
    return feed.where(is_counted_action("action"))


def day_n_retention(feed: DataFrame, n: int = 10, by: list[str] | None = None) -> DataFrame:
    """Share of each (start day, ``by``) cohort active exactly ``n`` days after starting.

    The cohort of a segment is every user starting that day who has any row in the
    segment; returners are those with a row in the segment on start + n. Cohorts with no
    returners are absent.
    """
    by = list(by if by is not None else ["source"])
    days = with_first_day(feed_active_days(feed, *by))
    per_user = (days.groupBy("user_id", "first_day", *by)
                .agg(F.bool_or(F.col("day") == F.date_add("first_day", n)).alias("returned")))
    cells = per_user.groupBy("first_day", *by).agg(
        F.count("*").alias("cohort"), F.count_if("returned").cast("long").alias("returned"))
    return (cells.where(F.col("returned") > 0)
            .select(F.col("first_day").alias("start_date"), F.date_add("first_day", n).alias("day"), *by,
                    percent("returned", "cohort").alias("retention")))


def week_n_retention(feed: DataFrame, n: int = 1, by: list[str] | None = None) -> DataFrame:
    """Week-n retention of Monday-week cohorts; ``n = 1`` is the second week."""
    by = list(by if by is not None else ["source"])
    weeks = (_feed_rows(feed).select("user_id", monday(utc_day("ts")).alias("day"), *by).distinct())
    weeks = with_first_day(weeks)
    per_user = (weeks.groupBy("user_id", "first_day", *by)
                .agg(F.bool_or(F.col("day") == F.date_add("first_day", 7 * n)).alias("returned")))
    cells = per_user.groupBy("first_day", *by).agg(
        F.count("*").alias("cohort"), F.count_if("returned").cast("long").alias("returned"))
    return (cells.where(F.col("returned") > 0)
            .select(F.col("first_day").alias("start_week"), F.date_add("first_day", 7 * n).alias("week"), *by,
                    percent("returned", "cohort").alias("retention")))


def retention_matrix(feed: DataFrame, by: list[str] | None = None, grain: str = "day") -> DataFrame:
    """Every (start, ``by``, offset) cell with active users, the cohort size and retention.

    ``grain`` is ``day`` (columns ``start_date``, offset in days) or ``week`` (``start_week``,
    a Monday, and offset in weeks). The cohort of a segment is every user starting then
    who has any row in the segment. Cells without active users are absent.
    """
    by = list(by if by is not None else ["source"])
    start, step = {"day": ("start_date", 1), "week": ("start_week", 7)}[grain]
    days = feed_active_days(feed, *by)
    if grain == "week":
        days = days.withColumn("day", monday("day")).distinct()
    days = with_first_day(days)
    offset = (F.datediff("day", "first_day") / step).cast("int")
    cells = days.groupBy("first_day", *by, offset.alias("offset")).agg(F.count("*").alias("active"))
    cohorts = (days.select("user_id", "first_day", *by).distinct()
               .groupBy("first_day", *by).agg(F.count("*").alias("cohort")))
    joined = cells.alias("c").join(cohorts.alias("k"), _keys_equal("c", "k", ["first_day", *by]))
    return joined.select(F.col("c.first_day").alias(start), *[F.col(f"c.{b}").alias(b) for b in by],
                         F.col("c.offset").alias("offset"), F.col("c.active"), F.col("k.cohort"),
                         percent("c.active", "k.cohort").alias("retention"))


def cohort_quality_report(feed: DataFrame, as_of, offsets: tuple[int, ...] = (1, 10, 30),
                          by: list[str] | None = None) -> DataFrame:
    """Retention of each (start day, ``by``) cohort after each of ``offsets`` days, one column each.

    Unlike :func:`day_n_retention` a cohort nobody returned from stays, with 0: such
    traffic is what the report looks for. A day that is not over by ``as_of`` gives NULL.
    """
    by = list(by if by is not None else ["source"])
    days = with_first_day(feed_active_days(feed.where(F.col("ts") < ts_lit(as_of)), *by))
    per_user = days.groupBy("user_id", "first_day", *by).agg(
        *[F.bool_or(F.col("day") == F.date_add("first_day", n)).alias(f"day_{n}") for n in offsets])
    cells = per_user.groupBy("first_day", *by).agg(
        F.count("*").alias("cohort"), *[F.count_if(f"day_{n}").alias(f"day_{n}") for n in offsets])
    return cells.select(
        F.col("first_day").alias("start_date"), *by, "cohort",
        *[F.when(F.date_add("first_day", n) < date_lit(as_of), percent(f"day_{n}", "cohort")).alias(f"day_{n}")
          for n in offsets])


def _keys_equal(left: str, right: str, keys: list[str]):
    cond = None
    for k in keys:
        term = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = term if cond is None else cond & term
    return cond


def _next_day_cells(days: DataFrame, start, end, by: list[str]) -> DataFrame:
    """Cohort and returners per (return day, ``by``) for day-1 retention.

    The cohort of a segment is users starting on the day before whose start-day rows are
    in the segment; returners are those of them with a row in the segment on the day.
    """
    days = with_first_day(days)
    s, e = to_date(start), to_date(end)
    near = days.where(F.col("first_day").between(date_lit(s - dt.timedelta(days=1)), date_lit(e - dt.timedelta(days=1)))
                      & (F.col("day") <= F.date_add("first_day", 1)))
    per_user = near.groupBy("user_id", "first_day", *by).agg(
        F.bool_or(F.col("day") == F.col("first_day")).alias("in_cohort"),
        F.bool_or(F.col("day") == F.date_add("first_day", 1)).alias("returned"))
    return (per_user.where("in_cohort")
            .groupBy(F.date_add("first_day", 1).alias("day"), *by)
            .agg(F.count("*").alias("cohort"), F.count_if("returned").cast("long").alias("returned"))
            .select("day", *by, percent("returned", "cohort").alias("retention")))


def next_day_retention_by_source(feed: DataFrame, messages: DataFrame, start, end,
                                 by: list[str] | None = None) -> DataFrame:
    """Day-1 retention of the feed and the messenger side by side per return day and source."""
    by = list(by if by is not None else ["source"])
    f = _next_day_cells(feed_active_days(feed, *by), start, end, by).alias("f")
    m = _next_day_cells(sender_active_days(messages, *by), start, end, by).alias("m")
    joined = f.join(m, _keys_equal("f", "m", ["day", *by]))
    return joined.select(F.col("f.day").alias("day"), *[F.col(f"f.{b}").alias(b) for b in by],
                         F.col("f.retention").alias("feed_retention"),
                         F.col("m.retention").alias("message_retention"))


def next_day_retention(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Day-1 retention of both services per return day, without a source split."""
    return next_day_retention_by_source(feed, messages, start, end, by=[])


def cohort_activity(feed: DataFrame, start_date, by: list[str] | None = None) -> DataFrame:
    """Daily active users per ``by`` segment of the cohort whose first day is ``start_date``."""
    by = list(by if by is not None else ["source"])
    days = with_first_day(feed_active_days(feed, *by))
    return (days.where(F.col("first_day") == date_lit(start_date))
            .groupBy("day", *by).agg(F.count("*").alias("dau")))


def weekly_lifecycle(feed: DataFrame, as_of, approx: bool = False, rsd: float = 0.01,
                     split_resurrected: bool = False) -> DataFrame:
    """Per Monday week: ``retained`` (active in it and the week before), ``new`` (active, not the
    week before; returning users included) and ``gone`` (active the week before, not in it),
    gone as a negative count. The week after ``as_of``'s week gets no gone row.

    Each active (user, week) is emitted once as itself and once as a marker on the next
    week; one aggregate on (user, week) then tells all three statuses apart -- no join,
    no per-user arrays. ``approx`` counts users per cell with a HyperLogLog sketch.

    With ``split_resurrected`` a user's first active week stays ``new`` and later returns
    after a break become ``resurrected``; the first week comes from a window over the
    user's (at most one per week) rows.
    """
    limit = date_lit(_monday_of(as_of))
    weeks = _feed_rows(feed).select("user_id", monday(utc_day("ts")).alias("week"))
    marks = weeks.select("user_id", F.inline(F.array(
        F.struct(F.col("week"), F.lit(True).alias("now"), F.lit(False).alias("before")),
        F.struct(F.date_add("week", 7).alias("week"), F.lit(False).alias("now"), F.lit(True).alias("before")))))
    per_user = marks.groupBy("user_id", "week").agg(
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))
    status = F.when(F.col("now") & F.col("before"), "retained")
    if split_resurrected:
        first_week = F.min(F.when(F.col("now"), F.col("week"))).over(Window.partitionBy("user_id"))
        per_user = per_user.withColumn("_first_week", first_week)
        status = status.when(F.col("now") & (F.col("week") > F.col("_first_week")), "resurrected")
    status = status.when(F.col("now"), "new").otherwise("gone")
    labelled = (per_user.withColumn("status", status)
                .where((F.col("status") != "gone") | (F.col("week") <= limit)))
    count = F.approx_count_distinct("user_id", rsd) if approx else F.count("*")
    cells = labelled.groupBy(F.col("week").alias("this_week"), "status").agg(count.alias("n"))
    return cells.select("this_week", "status",
                        F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n")).cast("long").alias("num_users"))


def _monday_of(value) -> dt.date:
    d = to_date(value)
    return d - dt.timedelta(days=d.weekday())


def weekly_lifecycle_approx(feed: DataFrame, as_of, rsd: float = 0.01) -> DataFrame:
    """The weekly lifecycle with users per week and status counted by a HyperLogLog sketch."""
    return weekly_lifecycle(feed, as_of, approx=True, rsd=rsd)


def stickiness_by_source(feed: DataFrame, messages: DataFrame, start, end,
                         by: list[str] | None = None) -> DataFrame:
    """Daily stickiness per service and ``by``: DAU over calendar-month MAU, in percent.

    MAU covers the whole calendar month of the day over all rows supplied, later days
    included, so a past day's value settles when its month ends.
    """
    by = list(by if by is not None else ["source"])
    s, e = to_date(start), to_date(end)
    m_lo = s.replace(day=1)
    m_hi = (e.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    f = (_feed_rows(feed).where((F.col("ts") >= ts_lit(m_lo)) & (F.col("ts") < ts_lit(m_hi)))
         .select("user_id", "ts", *by, F.lit("feed").alias("service")))
    m = (messages.where((F.col("ts") >= ts_lit(m_lo)) & (F.col("ts") < ts_lit(m_hi)))
         .select("user_id", "ts", *by, F.lit("message").alias("service")))
    days = (f.unionByName(m).select("service", "user_id", utc_day("ts").alias("day"), *by).distinct())
    dau = (days.where(F.col("day").between(date_lit(s), date_lit(e)))
           .groupBy("service", "day", *by).agg(F.count("*").alias("dau"))
           .withColumn("month", month_start("day")))
    mau = (days.select("service", "user_id", month_start("day").alias("month"), *by).distinct()
           .groupBy("service", "month", *by).agg(F.count("*").alias("mau")))
    j = dau.alias("d").join(mau.alias("m"), _keys_equal("d", "m", ["service", "month", *by]))
    return j.select(F.col("d.day").alias("day"), F.col("d.service").alias("service"),
                    *[F.col(f"d.{b}").alias(b) for b in by],
                    percent("d.dau", "m.mau").alias("stickiness"))


def stickiness(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Daily stickiness per service without a source split."""
    return stickiness_by_source(feed, messages, start, end, by=[])


def audience_drop(feed: DataFrame, day_a, day_b, by: list[str] | None = None) -> DataFrame:
    """Distinct feed users per segment on two days and the drop ``a - b``, largest first.

    A segment seen on either day stays, with 0 on the day it is missing.
    """
    by = list(by if by is not None else ["country", "city"])
    a, b = to_date(day_a), to_date(day_b)
    rows = _feed_rows(feed).where(
        ((F.col("ts") >= ts_lit(a)) & (F.col("ts") < ts_lit(a + dt.timedelta(days=1))))
        | ((F.col("ts") >= ts_lit(b)) & (F.col("ts") < ts_lit(b + dt.timedelta(days=1)))))
    seg_days = rows.select(*by, utc_day("ts").alias("day"), "user_id").distinct()
    counts = seg_days.groupBy(*by).agg(
        F.count_if(F.col("day") == date_lit(a)).cast("long").alias("users_a"),
        F.count_if(F.col("day") == date_lit(b)).cast("long").alias("users_b"))
    return (counts.withColumn("delta", F.col("users_a") - F.col("users_b"))
            .orderBy(F.desc("delta"), *[F.asc_nulls_first(c) for c in by]))


def top_audience_drops(feed: DataFrame, day_a, day_b, k: int = 10, by: list[str] | None = None) -> DataFrame:
    """The ``k`` segments with the largest drop, ranked 1..k; ties by segment, NULLs first."""
    by = list(by if by is not None else ["country", "city"])
    order = [F.desc("delta"), *[F.asc_nulls_first(c) for c in by]]
    top = audience_drop(feed, day_a, day_b, by).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *by, "users_a", "users_b", "delta")


def _segment_users(seen: DataFrame, names: list[str], whole: bool = False) -> DataFrame:
    """Users on either day in every segment of one or more of ``names``, and with ``whole`` of all users."""
    chosen = [list(c) for size in range(0 if whole else 1, len(names) + 1) for c in combinations(names, size)]
    dimensions = F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in names])
    per_user = (seen.groupingSets([[F.col("user_id"), *map(F.col, c)] for c in chosen], "user_id", *names)
                .agg(dimensions.alias("dimensions"), F.bool_or("on_a").alias("on_a"), F.bool_or("on_b").alias("on_b")))
    return per_user.groupBy("dimensions", *names).agg(F.count_if("on_a").alias("users_a"), F.count_if("on_b").alias("users_b"))


def drop_investigation(feed: DataFrame, day_a, day_b, attributes: list[str] | None = None) -> DataFrame:
    """Distinct feed users on two days in every segment of one or more ``attributes``.

    A segment fixes some attributes (named in ``dimensions``) and leaves the others NULL.
    Users are first reduced to one row per combination of values; each set of attributes
    then takes one row per (segment, user), so a segment that holds most users is still
    counted in parallel.
    """
    names = list(attributes or ["source", "os", "country", "city"])
    a, b = to_date(day_a), to_date(day_b)
    rows = _feed_rows(feed).where(ts_between_days("ts", a, a) | ts_between_days("ts", b, b))
    seen = rows.groupBy("user_id", *names).agg(F.bool_or(utc_day("ts") == date_lit(a)).alias("on_a"),
                                               F.bool_or(utc_day("ts") == date_lit(b)).alias("on_b"))
    counts = _segment_users(seen, names)
    delta = F.col("users_a") - F.col("users_b")
    return counts.select("*", delta.alias("delta"), percent(delta, "users_a").alias("drop_pct"))


def explain_drop(feed: DataFrame, day_a, day_b, attributes: list[str] | None = None, threshold: float = 20.0) -> DataFrame:
    """The few segments behind a fall in users between two days, the most telling one first.

    Each round scores every segment of :func:`drop_investigation`, and everyone, by the square of its
    loss over its users before, which is high for segments that lose much more than chance
    explains. The best one is named and its users leave, so neither its parts nor what contains it
    are named for the same users. Rounds end below ``threshold``; the first one always names a segment that lost users.
    """
    names = list(attributes or ["source", "os", "country", "city"])
    a, b = to_date(day_a), to_date(day_b)
    rows = _feed_rows(feed).where(ts_between_days("ts", a, a) | ts_between_days("ts", b, b))
    left = materialize(rows.groupBy("user_id", *names).agg(F.bool_or(utc_day("ts") == date_lit(a)).alias("on_a"),
                                                           F.bool_or(utc_day("ts") == date_lit(b)).alias("on_b")))
    found = []
    while True:
        lost = (_segment_users(left, names, whole=True).where("users_a > users_b")
                .withColumn("score", (F.col("users_a") - F.col("users_b")).cast("double") ** 2 / F.col("users_a")))
        size = F.when(F.col("dimensions") == "", 0).otherwise(F.size(F.split("dimensions", ",")))
        best = lost.orderBy(F.desc("score"), size, "dimensions", *[F.asc_nulls_first(n) for n in names]).first()
        if best is None or (found and best.score < threshold):
            break
        found.append((len(found) + 1, best.dimensions, *(best[n] for n in names), best.users_a, best.users_b, best.score))
        inside = F.lit(True)
        for name in filter(None, best.dimensions.split(",")):
            inside = inside & F.col(name).eqNullSafe(F.lit(best[name]))
        gone = F.bool_or(inside).over(Window.partitionBy("user_id"))
        left = materialize(left.withColumn("gone", gone).where("not gone").drop("gone"))
    columns = ", ".join(f"{n} {left.schema[n].dataType.simpleString()}" for n in names)
    return feed.sparkSession.createDataFrame(found, f"round int, dimensions string, {columns}, users_a long, users_b long, score double")


def stickiness_envelope(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Lowest and highest stickiness across sources per day and service."""
    return (stickiness_by_source(feed, messages, start, end).groupBy("day", "service")
            .agg(F.min("stickiness").alias("min_value"), F.max("stickiness").alias("max_value")))


def segment_envelope(values: DataFrame, keys: list[str], value_cols: dict[str, str]) -> DataFrame:
    """Lowest and highest value per key across segments, in long form.

    ``value_cols`` maps a label (such as a service) to the column holding its value.
    """
    long = values.unpivot(keys, list(value_cols.values()), "series", "value")
    labels = F.create_map(*[x for k, v in value_cols.items() for x in (F.lit(v), F.lit(k))])
    return (long.withColumn("service", labels[F.col("series")])
            .groupBy(*keys, "service")
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value")))
