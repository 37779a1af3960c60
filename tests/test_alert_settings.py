"""The alert backtest against single checks, outage alerts, and the split check on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from feedlens import schemas
from feedlens.operators import experiments
from feedlens.plans import jobs
from feedlens.sources.tables import load_tables
from tests.conftest import dataset

HOUR = dt.timedelta(hours=1)


def test_silent_service_alerts_and_reruns_replace_one_bucket(spark, scratch):
    t, path = load_tables(spark, dataset("sf0.01")), f"{scratch}/outage-alerts"
    silent = t.feed.where("ts < '2026-03-24 13:00:00'")  # made-up outage of the feed
    for as_of in ("2026-03-24T13:16:00", "2026-03-24T13:32:00", "2026-03-24T13:32:00"):
        rows = jobs.outage_alert_job(silent, t.messages, as_of, path).collect()
    feed_rows = [r for r in rows if r.metric in ("dau_feed", "views", "likes", "ctr")]
    assert feed_rows and all(r.silent and r.alert and r.value == 0 and r.metric != "ctr" for r in feed_rows)
    sent = t.messages.where("ts >= '2026-03-24 13:15:00' and ts < '2026-03-24 13:30:00'").count()
    assert {r.silent for r in rows if r.metric == "messages"} == {sent == 0}
    stored = spark.read.parquet(path)
    assert stored.select("bucket_ts").distinct().count() == 2
    assert stored.where("ts = '2026-03-24 13:15:00'").count() == len(rows)
    assert {"metric", "os", "value", "deviation"} <= set(stored.columns)


def test_split_check_on_made_up_groups(spark):
    day, at = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 12)
    users = [(u, 1) for u in range(60)] + [(u, 2) for u in range(100, 139)] + [(0, 2), (0, 2), (7, None)]
    feed = spark.createDataFrame([(u, 1, " View", at, at, 1, 30, "X", "Y", "iOS", "ads", g) for u, g in users],
                                 schemas.FEED_ACTIONS)
    arms = [(e, "x", g, arm, day, day, "s") for e, g, arm in
            [(1, 1, "control"), (1, 2, "treatment"), (2, 1, "control"), (3, 8, "control"), (3, 9, "treatment"),
             (4, 1, "control"), (4, 9, "treatment")]]
    arms = spark.createDataFrame(arms, schemas.EXPERIMENT_ARMS)
    for limit in (100, 0):
        got = {r.experiment_id: r for r in experiments.split_check(feed, arms, limit).collect()}
        assert got[1][1:5] == (2, 100, 1, 4.0) and math.isclose(got[1].p_value, math.erfc(math.sqrt(2)), rel_tol=1e-9)
        assert got[2][1:] == (1, 60, 0, None, None)
        assert got[3][1:] == (2, 0, 0, None, None)
        assert got[4][1:5] == (2, 60, 0, 60.0)
