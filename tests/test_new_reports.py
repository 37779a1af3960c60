"""Reports that name causes, adjust for history or estimate, against plain computations."""

from __future__ import annotations

import math
from itertools import combinations
from pathlib import Path

import duckdb
import pytest

from feedlens.operators import cohorts, experiments, rolling
from feedlens.sources.tables import load_tables
from tests.conftest import dataset

NAMES = ["source", "os", "country", "city"]


def explained(rows, threshold=20.0):
    """The rounds over (user, on which day, attributes) rows, by trying every segment."""
    found = []
    while True:
        best = None
        for size in range(5):
            for chosen in combinations(range(4), size):
                segments = {}
                for user, day, values in rows:
                    segments.setdefault(tuple(values[i] for i in chosen), (set(), set()))[day].add(user)
                for key, (a, b) in segments.items():
                    if len(a) > len(b):
                        values = [None] * 4
                        for i, v in zip(chosen, key):
                            values[i] = v
                        name = ",".join(NAMES[i] for i in chosen)
                        order = -((len(a) - len(b)) ** 2 / len(a)), size, name, [(v is not None, v or "") for v in values]
                        if best is None or order < best[0]:
                            best = order, (name, *values, len(a), len(b)), chosen, key, a | b
        if best is None or (found and -best[0][0] < threshold):
            return found
        found.append((len(found) + 1, *best[1], -best[0][0]))
        rows = [r for r in rows if r[0] not in best[4]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drop_is_explained_as_by_brute_force(spark, folder):
    feed = load_tables(spark, dataset(folder)).feed
    rows = feed.where("lower(trim(action)) in ('view', 'like') and to_date(ts) in ('2026-03-19', '2026-03-20')").selectExpr(
        "user_id", "int(to_date(ts) = '2026-03-20') day", *NAMES).distinct().collect()
    for threshold in (20.0, 2.0):
        found = cohorts.explain_drop(feed, "2026-03-19", "2026-03-20", threshold=threshold)
        assert [tuple(r) for r in found.orderBy("round").collect()] == explained([(r[0], r[1], r[2:]) for r in rows], threshold)


def test_a_planted_cause_is_named_once(spark):
    # made-up log: iOS users of one city are all missing on the second day
    rows = [(u, day, os, city) for u in range(600) for os, city in [(("iOS", "Android")[u % 2], f"c{u % 5}")]
            for day in (19, 20) if not (day == 20 and os == "iOS" and city == "c1")]
    log = spark.createDataFrame(rows, "user_id long, day int, os string, city string").selectExpr(
        "user_id", "'view' action", "timestamp(make_date(2026, 3, day)) ts", "'ads' source", "os", "'X' country", "city")
    found = cohorts.explain_drop(log, "2026-03-19", "2026-03-20").collect()
    assert [(r.dimensions, r.os, r.city, r.users_a, r.users_b) for r in found] == [("os,city", "iOS", "c1", 60, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_adjusted_test_matches_sql(spark, folder):
    t = load_tables(spark, dataset(folder))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("feed_actions", "experiment_arms"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{dataset(folder)}/{table}.parquet')")
    sql = Path(experiments.__file__).parent.parent / "plans" / "partial_sql" / "history_adjusted_test.sql"
    want = {r[0]: r[1:] for r in con.sql(sql.read_text()).fetchall()}
    found = experiments.history_adjusted_test(t.feed, t.arms).collect()
    assert {r.experiment_id for r in found} == set(want) and len(found) == len(want)
    for r in found:
        got = r.users_a, r.users_b, r.theta, r.effect, r.statistic, r.variance_left
        assert all(math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) for a, b in zip(got, want[r.experiment_id]))
        assert 0 < r.variance_left <= 1.0000001 and 0 <= r.p_value <= 1


def test_sketches_of_many_users_stay_within_the_error(spark, monkeypatch):
    monkeypatch.setattr(rolling, "SKETCH_BITS", 12)
    # made-up users: 30,000 each day, of whom two thirds were there the day before
    rows = spark.range(30_000 * 4).selectExpr("int(id / 30000) d", "id % 30000 + 10000 * int(id / 30000) user_id").selectExpr(
        "user_id", "'view' action", "timestamp(make_date(2026, 3, 1 + d)) ts")
    sketches = rolling.united(rolling.daily_sketches(rows, rows.where("user_id % 2 = 0")))
    found = {(r.day.day, r.service): r for r in rolling.rolling_audience(sketches, (1,)).collect()}
    assert len(found) == 12
    for day in (2, 3, 4):
        for service, share in (("feed", 1), ("message", 2), ("both", 2)):
            r = found[day, service]
            for got, want in ((r.users, 30_000), (r.retained, 20_000), (r.new, 10_000), (r.gone, -10_000)):
                assert abs(got - want / share) < 0.08 * 40_000 / share
    assert found[1, "feed"].gone == 0 and found[1, "feed"].retained == 0
