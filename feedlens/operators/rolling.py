"""Rolling audiences from one small sketch of users per day and service.

A Theta sketch has a bounded size however many users it has seen. Sketches can be united,
intersected and subtracted, so users of any period, and those who came or left between two
periods, are estimated without the logs. Counts up to a sketch's size are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.activity import feed_active_days, sender_active_days

SKETCH_BITS = 15  # up to 2^15 hashes, 256 KB; the standard error is 0.6% of the users united


def daily_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One sketch of the users of each ``day`` and ``service`` (feed or message)."""
    users = (feed_active_days(feed).withColumn("service", F.lit("feed"))
             .unionByName(sender_active_days(messages).withColumn("service", F.lit("message"))))
    return users.groupBy("day", "service").agg(F.theta_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def united(sketches: DataFrame) -> DataFrame:
    """One sketch per day and service from several; uniting one again changes nothing."""
    return sketches.groupBy("day", "service").agg(F.theta_union_agg("users", SKETCH_BITS).alias("users"))


def rolling_audience(sketches: DataFrame, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Users of the ``days`` days up to each day, and who of them is new or gone against the days before.

    ``service`` is feed, message or both (users of either service somewhere in the period). Days without
    activity have no rows. ``gone`` is a negative count.
    """
    known = sketches.select(F.col("day").alias("end")).distinct()
    spread = sketches.select("service", "users", F.col("day"), F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    ahead = spread.select("service", "users", "days", F.posexplode(F.sequence(F.lit(0), 2 * F.col("days") - 1)).alias("offset", "_n"), "day")
    placed = (ahead.select("service", "users", "days", F.date_add("day", F.col("offset")).alias("end"), (F.col("offset") < F.col("days")).alias("now"))
              .join(known, "end"))

    def period(service: str, now: bool) -> Column:
        chosen = F.when((F.col("service") == service) & (F.col("now") == now), F.col("users"))
        return F.theta_union_agg(chosen, SKETCH_BITS).alias(f"{service}_{'now' if now else 'before'}")

    sides = placed.groupBy("end", "days").agg(*(period(s, now) for s in ("feed", "message") for now in (True, False)))
    both = [F.theta_intersection(f"feed_{t}", f"message_{t}") for t in ("now", "before")]
    rows = sides.select("end", "days", F.explode(F.array(*(
        F.struct(F.lit(name).alias("service"), now.alias("now"), before.alias("before")) for name, now, before in (
            ("feed", F.col("feed_now"), F.col("feed_before")), ("message", F.col("message_now"), F.col("message_before")), ("both", *both))))).alias("s"))
    now, before, count = F.col("s.now"), F.col("s.before"), F.theta_sketch_estimate
    return rows.select(F.col("end").alias("day"), "days", "s.service", count(now).alias("users"),
                       count(F.theta_intersection(now, before)).alias("retained"), count(F.theta_difference(now, before)).alias("new"),
                       (-count(F.theta_difference(before, now))).alias("gone"))
