"""Audience, engagement and content KPIs of the feed and the messenger.

Every operator filters by event time first (the bound reaches the Parquet scan), counts
deduplicated rows where it counts events, and reduces to distinct user-days before any
combination of the two logs. Users of both services are found by tagging the two sets
of user-days and grouping them once on (day, user): one shuffle, no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    bucket_start,
    date_lit,
    monday,
    month_start,
    percent,
    round_half_even,
    to_date,
    to_utc_datetime,
    truncated_percent,
    ts_lit,
    utc_day,
)
from feedlens.operators.activity import (
    counted_feed,
    feed_active_days,
    sender_active_days,
    sent_messages,
)


def _yesterday(as_of) -> dt.date:
    return to_date(as_of) - dt.timedelta(days=1)


def _kpi_aggs():
    return [
        F.count_distinct("user_id").alias("dau"),
        F.count_if(F.col("action") == "view").cast("long").alias("views"),
        F.count_if(F.col("action") == "like").cast("long").alias("likes"),
    ]


def feed_kpis(feed: DataFrame, as_of) -> DataFrame:
    """Yesterday's feed audience, views, likes and CTR (in percent) as one row."""
    day = _yesterday(as_of)
    rows = counted_feed(feed, day, day, columns=[])
    return (rows.agg(*_kpi_aggs())
            .select(date_lit(day).alias("day"), "dau", "views", "likes",
                    percent("likes", "views").alias("ctr")))


def daily_feed_kpis(feed: DataFrame, start, end) -> DataFrame:
    """Feed audience, views, likes and CTR per UTC day from ``start`` to ``end`` inclusive."""
    rows = counted_feed(feed, start, end, columns=[])
    return (rows.groupBy("day").agg(*_kpi_aggs())
            .select("day", "dau", "views", "likes", percent("likes", "views").alias("ctr")))


_GRAINS = {"day": "day", "week": "week_start", "month": "month_start"}


def active_users(events: DataFrame, grain: str = "week", by: list[str] | None = None,
                 feed_log: bool = True) -> DataFrame:
    """Distinct active users per day, Monday week or calendar month, split by ``by``.

    A user seen under two values of a ``by`` column counts under both. ``feed_log``
    keeps only counted feed actions; pass False for the message log.
    """
    by = list(by or [])
    if grain not in _GRAINS:
        raise ValueError(f"grain must be one of {sorted(_GRAINS)}")
    rows = events.where(F.lower(F.trim("action")).isin("view", "like")) if feed_log else events
    day = utc_day("ts")
    period = {"day": day, "week": monday(day), "month": month_start(day)}[grain]
    return (rows.groupBy(period.alias(_GRAINS[grain]), *by)
            .agg(F.count_distinct("user_id").alias("users")))


def intraday_kpis(feed: DataFrame, as_of, bucket_minutes: int = 15) -> DataFrame:
    """Today's feed KPIs per bucket from UTC midnight up to ``as_of`` (excluded)."""
    moment = to_utc_datetime(as_of)
    midnight = to_date(moment)
    rows = feed.where((F.col("ts") >= ts_lit(midnight)) & (F.col("ts") < ts_lit(moment)))
    rows = counted_feed(rows, columns=[])
    return (rows.groupBy(bucket_start("ts", bucket_minutes).alias("ts")).agg(*_kpi_aggs())
            .select("ts", "dau", "views", "likes", percent("likes", "views").alias("ctr")))


def _service_flags(feed: DataFrame, messages: DataFrame, start, end, per_day: bool = True) -> DataFrame:
    """One row per (day, user) -- or per user over the period -- with feed and message flags."""
    keys = ["day", "user_id"] if per_day else ["user_id"]
    f = feed_active_days(feed, start=start, end=end).select(*keys, F.lit(True).alias("f"), F.lit(False).alias("m"))
    m = sender_active_days(messages, start=start, end=end).select(*keys, F.lit(False).alias("f"), F.lit(True).alias("m"))
    return (f.unionByName(m).groupBy(*keys)
            .agg(F.bool_or("f").alias("is_feed"), F.bool_or("m").alias("is_message")))


def _daily_overlap_counts(feed, messages, start, end) -> DataFrame:
    return (_service_flags(feed, messages, start, end).groupBy("day").agg(
        F.count_if("is_feed").cast("long").alias("feed"),
        F.count_if("is_message").cast("long").alias("message"),
        F.count_if(F.col("is_feed") & F.col("is_message")).cast("long").alias("both")))


def service_dau(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Long table ``(day, service, dau)`` for the feed, the messenger and users of both."""
    counts = _daily_overlap_counts(feed, messages, start, end)
    return counts.unpivot(["day"], ["feed", "message", "both"], "service", "dau")


def audience_overlap(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Per day: feed-only, message-only, both, and the whole app (``feed + message - both``)."""
    c = _daily_overlap_counts(feed, messages, start, end)
    return c.select(
        "day",
        (F.col("feed") - F.col("both")).alias("feed_only"),
        (F.col("message") - F.col("both")).alias("message_only"),
        "both",
        (F.col("feed") + F.col("message") - F.col("both")).alias("total"),
    )


def feed_only_users(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Number of feed users of the period who sent no message in it (receiving does not matter)."""
    flags = _service_flags(feed, messages, start, end, per_day=False)
    return flags.agg(F.count_if(F.col("is_feed") & ~F.col("is_message")).cast("long").alias("users")).select(
        date_lit(start).alias("start_date"), date_lit(end).alias("end_date"), "users")


def user_growth(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Per service: users through yesterday, users first seen yesterday and their share,
    and the messenger audience as a truncated percentage of the feed audience."""
    y = _yesterday(as_of)
    f = feed.where(F.lower(F.trim("action")).isin("view", "like")).select("user_id", "ts", F.lit("feed").alias("service"))
    m = messages.select("user_id", "ts", F.lit("message").alias("service"))
    first = (f.unionByName(m).groupBy("service", "user_id")
             .agg(F.min(utc_day("ts")).alias("first_day")))
    yl = date_lit(y)
    totals = first.agg(
        F.count_if((F.col("service") == "feed") & (F.col("first_day") <= yl)).cast("long").alias("feed_total"),
        F.count_if((F.col("service") == "feed") & (F.col("first_day") == yl)).cast("long").alias("feed_new"),
        F.count_if((F.col("service") == "message") & (F.col("first_day") <= yl)).cast("long").alias("message_total"),
        F.count_if((F.col("service") == "message") & (F.col("first_day") == yl)).cast("long").alias("message_new"),
    )
    share = truncated_percent("message_total", "feed_total")
    rows = totals.select(
        F.explode(F.array(
            F.struct(F.lit("feed").alias("service"), F.col("feed_total").alias("total_users"),
                     F.col("feed_new").alias("new_users")),
            F.struct(F.lit("message").alias("service"), F.col("message_total").alias("total_users"),
                     F.col("message_new").alias("new_users")),
        )).alias("r"), share.alias("share_of_feed_pct"))
    return rows.select("r.service", "r.total_users", "r.new_users",
                       percent("r.new_users", "r.total_users").alias("new_pct"), "share_of_feed_pct")


def post_growth(feed: DataFrame, as_of, lookback_days: int = 7) -> DataFrame:
    """All distinct posts through yesterday, and yesterday's new posts as a truncated percentage.

    A post is new yesterday when its first day among the ``lookback_days`` days before
    yesterday (and yesterday) is yesterday, so an older post seen again counts as new.
    """
    y = _yesterday(as_of)
    window_start = y - dt.timedelta(days=lookback_days)
    rows = (feed.where((F.col("ts") < ts_lit(y + dt.timedelta(days=1))) & F.col("post_id").isNotNull()
                       & F.lower(F.trim("action")).isin("view", "like"))
            .select("post_id", utc_day("ts").alias("day")))
    per_post = rows.groupBy("post_id").agg(
        F.min(F.when(F.col("day") >= date_lit(window_start), F.col("day"))).alias("first_recent"))
    totals = per_post.agg(
        F.count("*").alias("total_posts"),
        F.count_if(F.col("first_recent") == date_lit(y)).cast("long").alias("new_posts"))
    return totals.select(date_lit(y).alias("day"), "total_posts", "new_posts",
                         truncated_percent("new_posts", "total_posts").alias("new_pct"))


def content_metrics(feed: DataFrame, start, end) -> DataFrame:
    """Per day: distinct posts, views, likes, DAU, average views per post (whole number),
    reach = that rounded average over DAU in percent, and pooled CTR."""
    rows = counted_feed(feed, start, end, columns=["post_id"])
    daily = rows.groupBy("day").agg(
        F.count_distinct("post_id").alias("posts"),
        F.count_if(F.col("action") == "view").cast("long").alias("views"),
        F.count_if(F.col("action") == "like").cast("long").alias("likes"),
        F.count_distinct("user_id").alias("dau"))
    avg_views = round_half_even(F.try_divide(F.col("views").cast("double"), F.col("posts").cast("double")), 0)
    return (daily.withColumn("avg_views", avg_views.cast("long"))
            .select("day", "posts", "views", "likes", "dau", "avg_views",
                    percent("avg_views", "dau").alias("reach"),
                    percent("likes", "views").alias("ctr")))


def new_posts(feed: DataFrame, start, end, lookback_days: int | None = 1) -> DataFrame:
    """Posts per day of first appearance from ``start`` to ``end``.

    A post's first day is searched only from ``lookback_days`` before ``start``;
    ``lookback_days=None`` searches the whole history up to ``end``.
    """
    s, e = to_date(start), to_date(end)
    lower = None if lookback_days is None else s - dt.timedelta(days=lookback_days)
    rows = feed.where(F.col("ts") < ts_lit(e + dt.timedelta(days=1)))
    if lower is not None:
        rows = rows.where(F.col("ts") >= ts_lit(lower))
    rows = rows.where(F.col("post_id").isNotNull() & F.lower(F.trim("action")).isin("view", "like"))
    first = rows.groupBy("post_id").agg(F.min(utc_day("ts")).alias("day"))
    return (first.where(F.col("day").between(date_lit(s), date_lit(e)))
            .groupBy("day").agg(F.count("*").alias("new_posts")))


def actions_per_user(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Daily views, likes and messages, each also per active user of its own service.

    Days present in only one log are absent (inner join of two per-day aggregates).
    """
    f = counted_feed(feed, start, end, columns=[]).groupBy("day").agg(*_kpi_aggs())
    m = sent_messages(messages, start, end, columns=[]).groupBy("day").agg(
        F.count("*").alias("messages"), F.count_distinct("user_id").alias("senders"))
    j = f.join(m, "day")
    return j.select(
        "day", "views", "likes", "messages",
        round_half_even(F.try_divide(F.col("views").cast("double"), F.col("dau").cast("double"))).alias("views_per_user"),
        round_half_even(F.try_divide(F.col("likes").cast("double"), F.col("dau").cast("double"))).alias("likes_per_user"),
        round_half_even(F.try_divide(F.col("messages").cast("double"), F.col("senders").cast("double"))).alias("messages_per_user"),
    )


def post_index(feed: DataFrame) -> DataFrame:
    """First day, views and likes of every post, by UTC day of arrival.

    Views and likes of the arrival days add up, and the smallest of their first days is the
    post's, so the index can be stored by day of arrival and read with :func:`all_posts`.
    """
    rows = counted_feed(feed.where(F.col("post_id").isNotNull()), columns=["post_id", "received_at"])
    return rows.groupBy("post_id", utc_day("received_at").alias("arrival_day")).agg(
        F.min("day").alias("first_day"), *[F.count_if(F.col("action") == a).alias(f"{a}s") for a in ("view", "like")])


def all_posts(index: DataFrame) -> DataFrame:
    """One row per post of a :func:`post_index`."""
    return index.groupBy("post_id").agg(F.min("first_day").alias("first_day"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))


def post_totals(posts: DataFrame) -> DataFrame:
    """New posts of each day, and all posts up to and including it, from :func:`all_posts`."""
    new = posts.groupBy(F.col("first_day").alias("day")).agg(F.count("*").alias("new_posts"))
    return new.withColumn("total_posts", F.sum("new_posts").over(Window.orderBy("day")))
