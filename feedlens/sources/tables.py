"""Typed scans of the raw logs.

The logs are read with their declared schema rather than an inferred one, so a file
with a missing or drifted column fails at the read instead of deep inside a job. Any other
DataFrame source (a catalog table, JDBC, Kafka through ``readStream``) with the same
columns works with every operator unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedlens import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def read_feed_actions(spark: SparkSession, path: str) -> DataFrame:
    """The feed log: one view or like of a post per row."""
    return _read(spark, path, schemas.FEED_ACTIONS)


def read_message_actions(spark: SparkSession, path: str) -> DataFrame:
    """The messenger log: one message from ``user_id`` to ``receiver_id`` per row."""
    return _read(spark, path, schemas.MESSAGE_ACTIONS)


def read_experiment_arms(spark: SparkSession, path: str) -> DataFrame:
    """The experiment catalogue: which ``exp_group`` is which arm of which experiment."""
    return _read(spark, path, schemas.EXPERIMENT_ARMS)


@dataclass(frozen=True)
class EventTables:
    """The three inputs of the engine, as lazily scanned DataFrames."""

    feed: DataFrame
    messages: DataFrame
    arms: DataFrame


def load_tables(spark: SparkSession, root: str) -> EventTables:
    """Scan ``feed_actions``, ``message_actions`` and ``experiment_arms`` below ``root``."""
    root = root.rstrip("/")
    return EventTables(
        feed=read_feed_actions(spark, f"{root}/feed_actions.parquet"),
        messages=read_message_actions(spark, f"{root}/message_actions.parquet"),
        arms=read_experiment_arms(spark, f"{root}/experiment_arms.parquet"),
    )
