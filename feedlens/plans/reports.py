"""The full morning report on both services as one long table.

Sections: audience (overlap of the services, growth), content (posts, reach, CTR),
activity (actions per user) and effectiveness (next-day retention, stickiness). Every
section is an operator from ``feedlens.operators``; here they are only reshaped into
rows of (day, section, metric, segment, value) and stacked, so a chat bot, a BI tool
or a file export can render them without further computation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import date_lit, to_date
from feedlens.operators import audience, cohorts
from feedlens.operators.activity import day_level_rows
from feedlens.session import materialize

DIGEST_COLUMNS = ["day", "section", "metric", "segment", "value"]


def _long(df: DataFrame, section: str, metrics: list[str], segment=None, day=None) -> DataFrame:
    seg = F.lit("all") if segment is None else F.coalesce(F.col(segment).cast("string"), F.lit("unknown"))
    d = F.col("day") if day is None else date_lit(day)
    base = df.select(d.alias("day"), seg.alias("segment"), *[F.col(m).cast("double").alias(m) for m in metrics])
    long = base.unpivot(["day", "segment"], metrics, "metric", "value")
    return long.select("day", F.lit(section).alias("section"), "metric", "segment", "value")


def daily_digest(feed: DataFrame, messages: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The morning report for the ``days`` days ending the day before ``as_of``.

    The sections that only ask who was active on which day (overlap, growth, retention,
    stickiness) read each log reduced once to user-days and computed once; only content
    and activity counts read the raw rows.
    """
    end = to_date(as_of) - dt.timedelta(days=1)
    start = end - dt.timedelta(days=days - 1)
    feed_days = materialize(day_level_rows(feed, feed_log=True))
    message_days = materialize(day_level_rows(messages, feed_log=False))
    parts = [
        _long(audience.audience_overlap(feed_days, message_days, start, end), "audience",
              ["feed_only", "message_only", "both", "total"]),
        _long(audience.user_growth(feed_days, message_days, as_of), "audience",
              ["total_users", "new_users", "new_pct", "share_of_feed_pct"], segment="service", day=end),
        _long(audience.content_metrics(feed, start, end), "content",
              ["posts", "views", "likes", "dau", "avg_views", "reach", "ctr"]),
        _long(audience.post_growth(feed, as_of).drop("day"), "content",
              ["total_posts", "new_posts", "new_pct"], day=end),
        _long(audience.new_posts(feed, start, end), "content", ["new_posts"]),
        _long(audience.actions_per_user(feed, messages, start, end), "activity",
              ["views", "likes", "messages", "views_per_user", "likes_per_user", "messages_per_user"]),
        _long(cohorts.next_day_retention(feed_days, message_days, start, end), "retention",
              ["feed_retention", "message_retention"]),
        _long(cohorts.next_day_retention_by_source(feed_days, message_days, start, end), "retention",
              ["feed_retention", "message_retention"], segment="source"),
        _long(cohorts.stickiness(feed_days, message_days, start, end).groupBy("day")
              .pivot("service", ["feed", "message"]).agg(F.first("stickiness")), "stickiness",
              ["feed", "message"]),
        _long(cohorts.stickiness_by_source(feed_days, message_days, start, end).groupBy("day", "source")
              .pivot("service", ["feed", "message"]).agg(F.first("stickiness")), "stickiness",
              ["feed", "message"], segment="source"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*DIGEST_COLUMNS)
