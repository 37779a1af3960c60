"""The source mix in order of training."""

from __future__ import annotations

from feedlens.llm import queries
from tests.conftest import dataset


def test_mix_comes_in_order_of_training(spark):
    rows = queries.source_mix(spark, dataset("sf0.01")).collect()
    places = [r.first_position for r in rows]
    assert places == sorted(places, key=lambda p: (p is None, p or 0.0)) and places[0] is not None
    assert len(rows) == len({r.doc_id for r in rows}) == 1000
    assert all((r.first_position is None) == (r.taken == 0) for r in rows if r["size"])
