"""Declared schemas of the raw logs, the experiment catalogue and the engine's own tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_ACTIONS = StructType([
    StructField("user_id", LongType()),
    StructField("post_id", LongType()),
    StructField("action", StringType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("gender", IntegerType()),
    StructField("age", IntegerType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("os", StringType()),
    StructField("source", StringType()),
    StructField("exp_group", IntegerType()),
])

MESSAGE_ACTIONS = StructType([
    StructField("user_id", LongType()),
    StructField("receiver_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("gender", IntegerType()),
    StructField("age", IntegerType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("os", StringType()),
    StructField("source", StringType()),
])

EXPERIMENT_ARMS = StructType([
    StructField("experiment_id", LongType()),
    StructField("experiment_name", StringType()),
    StructField("exp_group", IntegerType()),
    StructField("arm", StringType()),
    StructField("start_date", DateType()),
    StructField("end_date", DateType()),
    StructField("bucket_salt", StringType()),
])

DAILY_SUMMARY = StructType([
    StructField("event_date", DateType()),
    StructField("dimension", StringType()),
    StructField("dimension_value", StringType()),
    StructField("views", LongType()),
    StructField("likes", LongType()),
    StructField("messages_received", LongType()),
    StructField("messages_sent", LongType()),
    StructField("users_received", LongType()),
    StructField("users_sent", LongType()),
])

BUCKET_METRICS = StructType([
    StructField("ts", TimestampType()),
    StructField("os", StringType()),
    StructField("dau_feed", LongType()),
    StructField("views", LongType()),
    StructField("likes", LongType()),
    StructField("ctr", DoubleType()),
    StructField("dau_mess", LongType()),
    StructField("messages", LongType()),
])

USER_DAYS = StructType([
    StructField("user_id", LongType()),
    StructField("source", StringType()),
    StructField("views", LongType()),
    StructField("likes", LongType()),
    StructField("messages", LongType()),
    StructField("day", DateType()),
    StructField("arrival_day", DateType()),
])

FEED_REPORT = StructType([
    StructField("day", DateType()),
    StructField("dau", LongType()),
    StructField("views", LongType()),
    StructField("likes", LongType()),
    StructField("ctr", DoubleType()),
    StructField("is_yesterday", BooleanType()),
])

ACTIVITY_CALENDAR = StructType([
    StructField("service", StringType()),
    StructField("user_id", LongType()),
    StructField("source", StringType()),
    StructField("block", IntegerType()),
    StructField("days", LongType()),
])

_PROFILE = StructType([
    StructField("age", IntegerType()),
    StructField("gender", IntegerType()),
    StructField("os", StringType()),
])

USER_PROFILES = StructType([
    StructField("user_id", LongType()),
    StructField("nulls_first", _PROFILE),
    StructField("nulls_last", _PROFILE),
])

USER_BUCKETS = StructType([
    StructField("ts", TimestampType()),
    StructField("os", StringType()),
    StructField("user_id", LongType()),
    StructField("is_feed", BooleanType()),
    StructField("views", LongType()),
    StructField("likes", LongType()),
    StructField("messages", LongType()),
    StructField("bucket_date", DateType()),
    StructField("arrival_day", DateType()),
])

POST_INDEX = StructType([
    StructField("post_id", LongType()),
    StructField("first_day", DateType()),
    StructField("views", LongType()),
    StructField("likes", LongType()),
    StructField("arrival_day", DateType()),
])

ANNOUNCED_DAYS = StructType([StructField("day", DateType())])

AUDIENCE_SKETCHES = StructType([
    StructField("day", DateType()),
    StructField("service", StringType()),
    StructField("users", BinaryType()),
])
