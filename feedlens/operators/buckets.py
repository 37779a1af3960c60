"""Metrics per time bucket in two steps: counts of each user, then totals over users.

The counts of users can be stored and added to. Distinct users of a bucket stay exact that way
when more of its rows arrive later, and only buckets with new rows need new totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import bucket_start, percent, utc_day
from feedlens.operators.activity import counted_feed, sent_messages

KEYS = ["ts", "os", "user_id", "is_feed", "arrival_day"]


def user_buckets(feed: DataFrame, messages: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Views, likes and messages of each user per bucket, os, log and UTC day of arrival.

    Delivery copies agree in their arrival time, so rows can be counted by days of arrival.
    """
    seen = counted_feed(feed, columns=["os", "received_at"]).withColumn("is_feed", F.lit(True))
    sent = sent_messages(messages, columns=["os", "received_at"]).withColumns({"is_feed": F.lit(False), "action": F.lit("message")})
    columns = [bucket_start("ts", bucket_minutes).alias("ts"), "os", "user_id", "is_feed", "action",
               utc_day("received_at").alias("arrival_day")]
    return seen.select(*columns).unionByName(sent.select(*columns)).groupBy(*KEYS).agg(
        *[F.count_if(F.col("action") == a).alias(f"{a}s") for a in ("view", "like", "message")])


def bucket_totals(users: DataFrame) -> DataFrame:
    """Metrics of each bucket and os with a row in either log; counts of a silent log are 0."""
    counts = ["views", "likes", "messages"]
    once = users.groupBy("ts", "os", "user_id", "is_feed").agg(*[F.sum(c).alias(c) for c in counts])
    totals = once.groupBy("ts", "os").agg(
        F.count_if("is_feed").alias("dau_feed"), F.count_if(~F.col("is_feed")).alias("dau_mess"), *[F.sum(c).alias(c) for c in counts])
    return totals.select("ts", "os", "dau_feed", "views", "likes", percent("likes", "views").alias("ctr"), "dau_mess", "messages")
