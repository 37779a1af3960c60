"""Metrics per time bucket: which rows count, and what travels to count them."""

from __future__ import annotations

import datetime as dt
import re

from feedlens import schemas
from feedlens.operators import anomaly
from feedlens.sources.tables import load_tables
from tests.conftest import dataset
from tests.test_plans import plan_text


def test_only_the_bucket_of_the_event_time_is_shuffled(spark):
    t = load_tables(spark, dataset("sf0.001"))
    plan = plan_text(anomaly.history_bucket_metrics(t.feed, t.messages))
    scans = re.findall(r"Scan parquet.*?\nOutput \[\d+\]: \[(.*?)\]", plan, re.S)
    exact = {column for scan in scans for column in re.findall(r"\b(?:ts|action)#\d+", scan)}
    shuffled = re.findall(r"hashpartitioning\((.*)\)", plan)
    assert len(exact) == 3 and shuffled
    assert not exact & set(re.findall(r"\w+#\d+", " ".join(shuffled)))


def test_rows_of_a_bucket_count_unless_they_are_copies(spark):
    # made-up rows of one quarter hour; each comes three times
    at, later = dt.datetime(2026, 3, 2, 10, 1), dt.datetime(2026, 3, 2, 10, 1, 0, 1)
    rest = [None, None, None, None]
    feed = [(1, 5, "view", at, at, *rest, "iOS", None, None), (1, 5, " View", at, at, *rest, "iOS", None, None),
            (1, 5, "view", later, at, *rest, "iOS", None, None), (1, None, "LIKE", at, at, *rest, "iOS", None, None),
            (2, 5, "view", at, at, 1, None, None, None, None, None, None), (2, 5, "view", at, at, None, 1, None, None, None, None, None),
            (2, 5, None, at, at, *rest, None, None, None), (2, 5, "share", at, at, *rest, None, None, None)]
    messages = [(1, 2, at, at, *rest, "iOS", None), (1, 2, later, at, *rest, "iOS", None), (3, None, at, at, *rest, None, None)]
    logs = [spark.createDataFrame(rows * 3, schema) for rows, schema in ((feed, schemas.FEED_ACTIONS), (messages, schemas.MESSAGE_ACTIONS))]
    got = anomaly.history_bucket_metrics(*logs).select("ts", "os", "dau_feed", "views", "likes", "dau_mess", "messages").collect()
    start = dt.datetime(2026, 3, 2, 10)
    assert sorted(map(tuple, got), key=str) == [(start, "iOS", 1, 3, 1, 1, 2), (start, None, 1, 2, 0, 1, 1)]
    assert anomaly.history_bucket_metrics(*(log.limit(0) for log in logs)).count() == 0
