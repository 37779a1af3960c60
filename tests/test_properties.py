"""Identities that hold between the analytics on the real tables, checked on sf0.01 and the odd copy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.columns import is_counted_action, monday, utc_day
from feedlens.operators import cohorts, experiments, summary
from feedlens.operators.activity import sent_messages
from feedlens.plans import catalog
from feedlens.sources.tables import load_tables
from tests.conftest import dataset

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_day_zero_retention_is_full(spark, folder):
    """Without a segment split every user is active on their first day. Split by source,
    a cohort holds users with any row under that source, so a cell never exceeds it."""
    t = load_tables(spark, dataset(folder))
    whole = cohorts.retention_matrix(t.feed, by=[]).where("offset = 0")
    assert whole.count() > 0
    assert whole.where("retention != 100 OR active != cohort").count() == 0
    split = catalog.retention_matrix(spark, dataset(folder))
    assert split.where("active > cohort OR retention > 100").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_lifecycle_identities(spark, folder):
    t = load_tables(spark, dataset(folder))
    weeks = (t.feed.where(is_counted_action("action"))
             .select("user_id", monday(utc_day("ts")).alias("week")).distinct()
             .groupBy("week").count().collect())
    audience = {r.week: r["count"] for r in weeks}
    cells = {}
    for r in cohorts.weekly_lifecycle(t.feed, catalog.AS_OF, split_resurrected=True).collect():
        cells.setdefault(r.this_week, {})[r.status] = r.num_users
    assert set(audience) <= set(cells)
    for week, c in cells.items():
        present = c.get("new", 0) + c.get("resurrected", 0) + c.get("retained", 0)
        assert present == audience.get(week, 0), week
        before = audience.get(week - dt.timedelta(days=7), 0)
        assert c.get("retained", 0) - c.get("gone", 0) == before, week
    plain = {(r.this_week, r.status): r.num_users for r in cohorts.weekly_lifecycle(t.feed, catalog.AS_OF).collect()}
    for week, c in cells.items():
        assert plain.get((week, "new"), 0) == c.get("new", 0) + c.get("resurrected", 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_messages_sent_equal_received(spark, folder):
    t = load_tables(spark, dataset(folder))
    facts = summary.user_message_facts(t.messages, catalog.YESTERDAY)
    totals = facts.agg(F.sum("messages_sent").alias("s"), F.sum("messages_received").alias("r")).collect()[0]
    msgs = sent_messages(t.messages, catalog.YESTERDAY, catalog.YESTERDAY)
    assert totals.s == msgs.count()
    assert totals.r == msgs.where(F.col("receiver_id").isNotNull()).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollup_dimensions_share_totals(spark, folder):
    rows = catalog.dimension_rollup(spark, dataset(folder))
    measures = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
    per_dim = {r.dimension: tuple(r[m] for m in measures)
               for r in rows.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in measures]).collect()}
    assert set(per_dim) == {"os", "gender", "age"}
    assert len(set(per_dim.values())) == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_overlap_adds_up(spark, folder):
    for r in catalog.audience_overlap(spark, dataset(folder)).collect():
        assert r.total == r.feed_only + r.message_only + r.both


def test_mann_whitney_statistics_of_both_sides_add_up(spark):
    _, units = catalog._units(spark, dataset("sf0.01"), catalog.AB_EXPERIMENT)
    groups = [r.exp_group for r in units.select("exp_group").distinct().collect()]
    a, b = sorted(groups)
    ab = experiments.mann_whitney_u(units, a, b).collect()[0]
    ba = experiments.mann_whitney_u(units, b, a).collect()[0]
    assert ab.statistic + ba.statistic == pytest.approx(ab.n_a * ab.n_b)
    assert ab.p_value == pytest.approx(ba.p_value)
