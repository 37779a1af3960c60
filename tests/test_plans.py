"""Physical-plan properties that matter on large logs.

Date bounds must reach the Parquet scan as pushed filters, queries that need only a few
columns must read only those, and no plan may evaluate Python per row.
"""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from feedlens.plans import catalog
from tests.conftest import dataset

READ_ONLY_QUERIES = [
    "feed_kpis", "daily_feed_kpis", "active_users", "intraday_kpis", "service_dau", "audience_overlap",
    "user_growth", "content_metrics", "new_posts", "actions_per_user", "first_seen", "day_n_retention",
    "retention_matrix", "next_day_retention", "weekly_lifecycle", "stickiness", "audience_drop",
    "user_daily_facts", "dimension_rollup", "user_ctr", "welch_t_test", "mann_whitney_u",
    "bucketed_ctr", "bucket_metrics", "ensemble_band", "anomaly_alerts", "profile_conflicts",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def feed_scans(plan: str) -> list[str]:
    """The text of each Parquet scan of the feed log in a formatted plan."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and "feed_actions" in b]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_python_evaluation(spark, name):
    plan = plan_text(getattr(catalog, name)(spark, dataset("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow"):
        assert marker not in plan, (name, marker)


def _bounded(scan: str) -> bool:
    pushed = re.search(r"PushedFilters: \[(.*)\]", scan).group(1)
    return "GreaterThanOrEqual(ts," in pushed and "LessThan(ts," in pushed


@pytest.mark.parametrize("name", ["feed_kpis", "daily_feed_kpis", "content_metrics", "user_ctr", "bucket_metrics"])
def test_date_bounds_reach_the_scan(spark, name):
    scans = feed_scans(plan_text(getattr(catalog, name)(spark, dataset("sf0.001"))))
    assert scans and all(_bounded(s) for s in scans), name


def test_daily_facts_bound_the_day_scan(spark):
    """The day's facts read one day; only the profile fallback reads all history, for few columns."""
    scans = feed_scans(plan_text(catalog.user_daily_facts(spark, dataset("sf0.001"))))
    bounded = [s for s in scans if _bounded(s)]
    assert bounded
    for s in scans:
        if not _bounded(s):
            schema = re.search(r"ReadSchema: struct<(.*)>", s).group(1)
            assert "city" not in schema and "post_id" not in schema, schema


@pytest.mark.parametrize("name", ["active_users", "first_seen", "day_n_retention", "weekly_lifecycle",
                                  "audience_drop"])
def test_distinct_user_queries_read_few_columns(spark, name):
    scans = feed_scans(plan_text(getattr(catalog, name)(spark, dataset("sf0.001"))))
    assert scans, name
    for scan in scans:
        schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
        assert "received_at" not in schema and "post_id" not in schema, (name, schema)
