"""Two-sample tests against brute-force computations on small, hand-built units.

The units include ties, users without views (CTR NULL) and a group of identical values,
so the tie correction, NULL handling and degenerate cases are exercised.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedlens.operators import experiments

# Units made up for this test as (exp_group, user_id, views, likes); views 0 gives a NULL CTR
# that every test skips.
ROWS = [
    (1, 1, 10, 1), (1, 2, 10, 2), (1, 3, 4, 1), (1, 4, 8, 2), (1, 5, 10, 0), (1, 6, 0, 0),
    (1, 7, 20, 5), (1, 8, 5, 1), (1, 9, 10, 2), (1, 10, 3, 3),
    (2, 11, 10, 3), (2, 12, 10, 2), (2, 13, 4, 2), (2, 14, 8, 4), (2, 15, 6, 3), (2, 16, 0, 0),
    (2, 17, 12, 6), (2, 18, 5, 0), (2, 19, 9, 3), (2, 20, 7, 7), (2, 21, 10, 5), (2, 22, 2, 1),
]


def units_df(spark, rows=ROWS):
    df = spark.createDataFrame(rows, "exp_group int, user_id long, views long, likes long")
    return df.selectExpr("exp_group", "user_id", "views", "likes", "try_divide(likes, views) AS ctr")


def samples(rows=ROWS):
    a = np.array([l / v for g, _, v, l in rows if g == 1 and v > 0])
    b = np.array([l / v for g, _, v, l in rows if g == 2 and v > 0])
    return a, b


def t_two_sided_p(t: float, df: float) -> float:
    """2 * P(T > |t|) by integrating the Student density on a fine grid."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    x = np.linspace(0.0, abs(t), 400_001)
    f = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 1.0 - 2.0 * np.trapezoid(f, x)


def brute_mann_whitney(a, b):
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    pooled = np.concatenate([a, b])
    _, counts = np.unique(pooled, return_counts=True)
    n_a, n_b = len(a), len(b)
    n = n_a + n_b
    ties = float(np.sum(counts ** 3 - counts))
    sd = math.sqrt(n_a * n_b / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(u - n_a * n_b / 2) - 0.5) / sd
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def test_student_matches_brute_force(spark):
    a, b = samples()
    row = experiments.student_t_test(units_df(spark), 1, 2).collect()[0]
    df = len(a) + len(b) - 2
    s2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / df
    t = (a.mean() - b.mean()) / math.sqrt(s2 * (1 / len(a) + 1 / len(b)))
    assert (row.n_a, row.n_b) == (len(a), len(b))
    assert row.df == pytest.approx(df)
    assert row.statistic == pytest.approx(t, rel=1e-12)
    assert row.p_value == pytest.approx(t_two_sided_p(t, df), abs=1e-8)


def test_welch_matches_brute_force(spark):
    a, b = samples()
    row = experiments.welch_t_test(units_df(spark), 1, 2).collect()[0]
    qa, qb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(qa + qb)
    df = (qa + qb) ** 2 / (qa ** 2 / (len(a) - 1) + qb ** 2 / (len(b) - 1))
    assert row.statistic == pytest.approx(t, rel=1e-12)
    assert row.df == pytest.approx(df, rel=1e-12)
    assert row.p_value == pytest.approx(t_two_sided_p(t, df), abs=1e-8)


@pytest.mark.parametrize("range_buckets", [1, 3, 64])
def test_mann_whitney_matches_pair_count(spark, range_buckets):
    a, b = samples()
    u, z, p = brute_mann_whitney(a, b)
    row = experiments.mann_whitney_u(units_df(spark), 1, 2, range_buckets=range_buckets).collect()[0]
    assert (row.n_a, row.n_b) == (len(a), len(b))
    assert row.statistic == pytest.approx(u)
    assert row.z == pytest.approx(z, rel=1e-12)
    assert row.p_value == pytest.approx(p, rel=1e-12)


def test_mann_whitney_by_group_keys(spark):
    """Grouped runs give each group's own statistic, as separate runs would."""
    base = units_df(spark)
    stacked = base.selectExpr("'x' AS metric", "*").unionByName(
        base.selectExpr("'y' AS metric", "exp_group", "user_id", "views", "likes", "ctr * ctr AS ctr"))
    got = {r.metric: r for r in experiments.mann_whitney_u(stacked, 1, 2, by=["metric"]).collect()}
    a, b = samples()
    assert got["x"].statistic == pytest.approx(brute_mann_whitney(a, b)[0])
    assert got["y"].statistic == pytest.approx(brute_mann_whitney(a * a, b * b)[0])


def test_identical_samples(spark):
    """Equal samples give t = 0 and p = 1."""
    rows = [(g, g * 100 + i, 10, i % 4) for g in (1, 2) for i in range(12)]
    row = experiments.student_t_test(units_df(spark, rows), 1, 2).collect()[0]
    assert row.statistic == 0.0
    assert row.p_value == pytest.approx(1.0)
    mw = experiments.mann_whitney_u(units_df(spark, rows), 1, 2).collect()[0]
    assert mw.statistic == pytest.approx(72.0)
    assert mw.p_value == pytest.approx(1.0)


def test_degenerate_variance_gives_null(spark):
    """Constant, equal groups have no defined t statistic: NULL rather than an error."""
    rows = [(g, g * 100 + i, 10, 2) for g in (1, 2) for i in range(5)]
    row = experiments.welch_t_test(units_df(spark, rows), 1, 2).collect()[0]
    assert row.statistic is None and row.p_value is None


def test_linearized_control_mean_is_zero(spark):
    """Linearized likes of the control average to zero when weighted by its own views."""
    lin = experiments.linearized_likes(units_df(spark), 1, 2).where("exp_group = 1")
    total = lin.agg({"lin_likes": "sum"}).collect()[0][0]
    assert total == pytest.approx(0.0, abs=1e-9)


def test_smoothed_ctr_formula(spark):
    rows = experiments.smoothed_ctr(units_df(spark), alpha=5.0).collect()
    pooled = {g: sum(l for gg, _, v, l in ROWS if gg == g) / sum(v for gg, _, v, l in ROWS if gg == g)
              for g in (1, 2)}
    for r in rows:
        assert r.smoothed_ctr == pytest.approx((r.likes + 5.0 * pooled[r.exp_group]) / (r.views + 5.0))


# Worked example with a known answer: (likes, views) per user of two small groups.
KNOWN_A = [(1, 10), (2, 10), (3, 10), (4, 20)]
KNOWN_B = [(3, 10), (4, 10), (10, 20), (6, 10), (1, 5)]


def known_units(spark):
    rows = [(1, i, v, l) for i, (l, v) in enumerate(KNOWN_A)] + [(2, 100 + i, v, l) for i, (l, v) in enumerate(KNOWN_B)]
    return units_df(spark, rows)


def test_student_known_answer(spark):
    r = experiments.student_t_test(known_units(spark), 1, 2).collect()[0]
    assert (r.statistic, r.df, r.p_value) == (pytest.approx(-2.277100, abs=1e-6), 7.0, pytest.approx(0.056879, abs=1e-6))


def test_mann_whitney_known_answer(spark):
    r = experiments.mann_whitney_u(known_units(spark), 1, 2).collect()[0]
    assert r.statistic == pytest.approx(2.5)
    assert r.z == pytest.approx(1.751521, abs=1e-6)
    assert r.p_value == pytest.approx(0.079856, abs=1e-6)


def test_welch_known_answer(spark):
    r = experiments.welch_t_test(known_units(spark), 1, 2).collect()[0]
    assert r.statistic == pytest.approx(-2.449490, abs=1e-6)
    assert r.df == pytest.approx(6.193548, abs=1e-6)
    assert r.p_value == pytest.approx(0.048571, abs=1e-6)
