"""Streams go on from their saved progress only with the table that it belongs to."""

from __future__ import annotations

import pytest

from feedlens import session
from feedlens.plans import catalog
from tests.conftest import dataset

ROOT = dataset("sf0.001")


@pytest.mark.parametrize("run", [catalog.stream_daily_summary, catalog.stream_bucket_metrics])
def test_a_new_warehouse_gets_all_rows_again(spark, scratch, monkeypatch, run):
    first = sorted(map(str, run(spark, ROOT, tag="moved_").collect()))
    assert first and sorted(map(str, run(spark, ROOT, tag="moved_").collect())) == first
    monkeypatch.setattr(session, "warehouse_root", lambda _: f"{scratch}/other-warehouse")
    assert sorted(map(str, run(spark, ROOT, tag="moved_").collect())) == first
