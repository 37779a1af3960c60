"""Daily user facts and the dimension roll-up behind the daily summary table.

Facts are keyed by (event_date, user_id) so one plan serves a single day or any set of
days: the daily job passes one day, the streaming summary passes every day a
micro-batch touched. Measures of the two logs are combined by tagging and one
aggregate on the user key, not by outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.activity import counted_feed, sent_messages

MEASURES = ["views", "likes", "messages_sent", "users_sent", "messages_received", "users_received"]
SUMMARY_COLUMNS = ["event_date", "dimension", "dimension_value", "views", "likes",
                   "messages_received", "messages_sent", "users_received", "users_sent"]
DIMENSIONS = ["os", "gender", "age"]


def user_feed_facts(feed: DataFrame, start, end=None) -> DataFrame:
    """Per (event_date, user): views, likes and the separate minima of age, gender and os."""
    rows = counted_feed(feed, start, end or start, columns=["age", "gender", "os"])
    return rows.groupBy(F.col("day").alias("event_date"), "user_id").agg(
        F.count_if(F.col("action") == "view").cast("long").alias("views"),
        F.count_if(F.col("action") == "like").cast("long").alias("likes"),
        F.min("age").alias("age"), F.min("gender").alias("gender"), F.min("os").alias("os"))


def user_message_facts(messages: DataFrame, start, end=None) -> DataFrame:
    """Per (event_date, user): messages sent and received, distinct people written to and heard from.

    Each message becomes a "sent" row for its sender and a "received" row for its
    receiver; one aggregate on (day, user, side, other user) makes the distinct counts
    exact, and a second one on (day, user) sums them. A message to oneself counts on
    both sides; a message without receiver counts as sent only.
    """
    rows = sent_messages(messages, start, end or start, columns=["receiver_id"])
    sides = rows.select("day", F.inline(F.array(
        F.struct(F.col("user_id").alias("me"), F.col("receiver_id").alias("other"), F.lit(True).alias("sent")),
        F.struct(F.col("receiver_id").alias("me"), F.col("user_id").alias("other"), F.lit(False).alias("sent")))))
    sides = sides.where(F.col("sent") | F.col("me").isNotNull())
    pairs = sides.groupBy("day", "me", "sent", "other").agg(F.count("*").alias("n"))
    return pairs.groupBy(F.col("day").alias("event_date"), F.col("me").alias("user_id")).agg(
        F.coalesce(F.sum(F.when(F.col("sent"), F.col("n"))), F.lit(0)).cast("long").alias("messages_sent"),
        F.count_if(F.col("sent") & F.col("other").isNotNull()).cast("long").alias("users_sent"),
        F.coalesce(F.sum(F.when(~F.col("sent"), F.col("n"))), F.lit(0)).cast("long").alias("messages_received"),
        F.count_if(~F.col("sent")).cast("long").alias("users_received"))


def user_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every distinct (user, age, gender, os) seen as a row's own values in either log."""
    cols = ["user_id", "age", "gender", "os"]
    return feed.select(*cols).unionByName(messages.select(*cols)).distinct()


def _first(profile: F.Column, nulls_first: bool) -> F.Column:
    """A struct that orders profiles by age, gender and os, with nulls before or after every value."""
    fields = [(c, profile[c], profile[c].isNull() != F.lit(nulls_first)) for c in ("age", "gender", "os")]
    return F.struct(*(x for name, value, flag in fields for x in (flag.alias(f"{name}_rank"), value.alias(name))))


def smallest_profiles(profiles: DataFrame) -> DataFrame:
    """The smallest (age, gender, os) of each user, once with nulls before every value and once after.

    ``profiles`` has such rows already, or ``age``, ``gender`` and ``os`` as logged. The smallest of parts is the smallest of all,
    so profiles can be merged in any order and any number of times.
    """
    if "age" in profiles.columns:
        seen = F.struct("age", "gender", "os")
        profiles = profiles.select("user_id", seen.alias("nulls_first"), seen.alias("nulls_last"))
    best = profiles.groupBy("user_id").agg(*[F.min(_first(F.col(c), c == "nulls_first")).alias(c) for c in ("nulls_first", "nulls_last")])
    return best.select("user_id", *[F.struct(*(F.col(f"{c}.{f}").alias(f) for f in ("age", "gender", "os"))).alias(c)
                                    for c in ("nulls_first", "nulls_last")])


def user_daily_facts(feed: DataFrame, messages: DataFrame, start, end=None, profiles: DataFrame | None = None) -> DataFrame:
    """One row per (event_date, user) active on the day, with all six measures and one profile.

    Users are those with a counted feed row, a sent or a received message. Missing
    measures are 0. The profile is the day's feed minima when the user has feed rows that
    day, else their smallest (age, gender, os) triple on any day of either log (nulls last), else
    NULL. With ``profiles``, a stored table of :func:`smallest_profiles`, only the days asked for are
    read; without, the profiles of users who need one are searched in both logs.
    """
    f = user_feed_facts(feed, start, end)
    m = user_message_facts(messages, start, end)
    zero = F.lit(0).cast("long")
    tagged = (f.select("event_date", "user_id", "views", "likes",
                       zero.alias("messages_sent"), zero.alias("users_sent"),
                       zero.alias("messages_received"), zero.alias("users_received"),
                       "age", "gender", "os", F.lit(True).alias("has_feed"))
              .unionByName(m.select("event_date", "user_id", zero.alias("views"), zero.alias("likes"),
                                    "messages_sent", "users_sent", "messages_received", "users_received",
                                    F.lit(None).cast("int").alias("age"), F.lit(None).cast("int").alias("gender"),
                                    F.lit(None).cast("string").alias("os"), F.lit(False).alias("has_feed"))))
    facts = tagged.groupBy("event_date", "user_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in MEASURES],
        F.max("age").alias("age"), F.max("gender").alias("gender"), F.max("os").alias("os"),
        F.bool_or("has_feed").alias("has_feed"))
    needs_fallback = facts.where(~F.col("has_feed")).select("user_id").distinct()
    if profiles is None:
        profiles = smallest_profiles(user_profiles(feed, messages).join(needs_fallback, "user_id", "left_semi"))
    fallback = profiles.select("user_id", *[F.col(f"nulls_last.{c}").alias(f"fallback_{c}") for c in ("age", "gender", "os")])
    joined = facts.join(fallback, "user_id", "left")
    pick = F.col("has_feed")
    return joined.select(
        "event_date", "user_id",
        F.when(pick, F.col("age")).otherwise(F.col("fallback_age")).alias("age"),
        F.when(pick, F.col("gender")).otherwise(F.col("fallback_gender")).alias("gender"),
        F.when(pick, F.col("os")).otherwise(F.col("fallback_os")).alias("os"),
        *MEASURES)


def dimension_rollup(facts: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Sums of the six measures per event_date by each dimension separately, stacked.

    One grouping-sets aggregate (a single Expand and shuffle) yields every dimension;
    ``dimension_value`` is the attribute as text with NULL shown as ``unknown``.
    ``users_sent`` and ``users_received`` are summed over users, so they count pairs.
    """
    dims = list(dimensions or DIMENSIONS)
    sets = [[F.col("event_date"), F.col(d)] for d in dims]
    agg = facts.groupingSets(sets, "event_date", *dims).agg(
        *[F.sum(c).cast("long").alias(c) for c in MEASURES],
        *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    name = None
    value = None
    for d in dims:
        is_d = F.col(f"_g_{d}") == 0
        name = F.when(is_d, F.lit(d)) if name is None else name.when(is_d, F.lit(d))
        v = F.coalesce(F.col(d).cast("string"), F.lit("unknown"))
        value = F.when(is_d, v) if value is None else value.when(is_d, v)
    return agg.select("event_date", name.alias("dimension"), value.alias("dimension_value"),
                      *[c for c in SUMMARY_COLUMNS[3:]])


def daily_summary(feed: DataFrame, messages: DataFrame, start, end=None, profiles: DataFrame | None = None) -> DataFrame:
    """Summary rows for the days ``start``..``end``: user facts rolled up by os, gender and age."""
    return dimension_rollup(user_daily_facts(feed, messages, start, end, profiles))
