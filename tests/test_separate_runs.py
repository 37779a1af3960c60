"""Runs of different names that go on at the same time do not share tables."""

from __future__ import annotations

from feedlens import schemas
from feedlens.plans import catalog
from feedlens.sources.tables import load_tables
from feedlens.streaming import replay
from tests.conftest import dataset

ROOT = dataset("sf0.001")


def test_landed_rows_stay_while_another_run_lands_the_logs(spark):
    feed, messages = catalog._landed(spark, ROOT)
    catalog._landed(spark, ROOT)
    t = load_tables(spark, ROOT)
    assert (feed.dropna(subset=["ts"]).count(), messages.dropna(subset=["ts"]).count()) == (t.feed.count(), t.messages.count())


def test_replay_and_late_data_report_keep_tables_of_their_own(spark, monkeypatch):
    used = []

    def noted(feed, messages, path, checkpoint):
        used.append({path, checkpoint})
        return spark.createDataFrame([], schemas.BUCKET_METRICS)

    monkeypatch.setattr(replay, "replay_bucket_metrics", noted)
    catalog.stream_bucket_metrics_replay(spark, ROOT)
    catalog.stream_late_data(spark, ROOT)
    assert len(used) == 2 and not used[0] & used[1]
