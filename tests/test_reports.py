"""Reports and resampling queries checked against brute-force recomputation or their parts.

These queries have no single SQL statement: their draws are seeded hashes and their
reports stack other queries. Each check recomputes a result independently from rows the
query exposes, or compares a report with the queries it is made of.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import cohorts, experiments
from feedlens.plans import catalog
from feedlens.sources.tables import load_tables
from tests.conftest import dataset

ROOT = "sf0.01"


def _pooled_t(a: np.ndarray, b: np.ndarray) -> float:
    df = len(a) + len(b) - 2
    s2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / df
    return (a.mean() - b.mean()) / math.sqrt(s2 * (1 / len(a) + 1 / len(b)))


@pytest.fixture(scope="module")
def ab(spark):
    design, units = catalog._units(spark, dataset(ROOT), catalog.AB_EXPERIMENT)
    return design, units.cache()


def test_aa_statistics_recomputed_from_their_samples(spark, ab):
    design, units = ab
    a, b = sorted(design.arms)
    samples = experiments.aa_samples(units, a, b, iterations=25, n=30, seed=3).cache()
    tests = {r.iteration: r.statistic for r in experiments.aa_test(units, a, b, samples=samples).collect()}
    drawn = samples.toPandas()
    assert len(tests) == 25
    for it, group in drawn.groupby("iteration"):
        xa = group.loc[group.exp_group == a, "ctr"].to_numpy(float)
        xb = group.loc[group.exp_group == b, "ctr"].to_numpy(float)
        assert len(xa) == len(xb) == 30
        assert tests[it] == pytest.approx(_pooled_t(xa, xb), rel=1e-9)
    rate = experiments.rejection_rate(experiments.aa_test(units, a, b, samples=samples), 0.05).collect()[0]
    p = [r.p_value for r in experiments.aa_test(units, a, b, samples=samples).collect()]
    assert rate.rejected == sum(v <= 0.05 for v in p)


def test_bootstrap_does_not_depend_on_partitions(spark, ab):
    design, units = ab
    groups = [design.group_of("control"), design.group_of("treatment")]
    runs = [sorted(map(str, experiments.poisson_bootstrap(units.repartition(n, "user_id"), 4, seed=7, groups=groups).collect())) for n in (1, 7)]
    assert runs[0] == runs[1] and len(set(runs[0])) == 8


def test_bootstrap_weights_of_equal_units_add_up_to_a_poisson_number(spark):
    # 400 users with one like of one view, one with none of 100: CTR = w / (w + 100 v), v of mean 1
    rows = [(1, i, 1, 1) for i in range(400)] + [(1, 400, 100, 0)]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, views long, likes long")
    found = experiments.poisson_bootstrap(units, 4000, seed=3).toPandas()["ctr"]
    only_ones = found[found == 1]  # v = 0, with a chance of 1 / e
    one = found[(found < 1) & (found > 0.75)]  # v = 1, so w = 100 ctr / (1 - ctr)
    w = 100 * one / (1 - one)
    assert abs(len(only_ones) / 4000 - np.exp(-1)) < 0.03
    assert abs(w.mean() - 400) < 3 and 0.85 < w.var() / 400 < 1.15


def test_bootstrap_difference_quantiles(spark, ab):
    design, units = ab
    c, t = design.group_of("control"), design.group_of("treatment")
    reps = experiments.poisson_bootstrap(units, 200, seed=2, groups=[c, t]).toPandas()
    wide = reps.pivot(index="replicate", columns="exp_group", values="ctr")
    diff = (wide[t] - wide[c]).to_numpy()
    got = dict(experiments.bootstrap_difference(
        experiments.poisson_bootstrap(units, 200, seed=2, groups=[c, t]), c, t).collect())
    q = np.percentile(diff, [2.5, 50, 97.5])
    assert got["q025"] == pytest.approx(q[0], rel=1e-12)
    assert got["q50"] == pytest.approx(q[1], rel=1e-12)
    assert got["q975"] == pytest.approx(q[2], rel=1e-12)
    assert got["mean"] == pytest.approx(diff.mean(), rel=1e-12)


def test_experiment_report_rows_equal_their_tests(spark, ab):
    design, units = ab
    c, t = design.group_of("control"), design.group_of("treatment")
    rep = {r.method: r for r in experiments.experiment_report(units, c, t, design.bucket_salt).collect()}
    assert set(rep) == {"ctr:welch_t", "ctr:mann_whitney_u", "smoothed_ctr:welch_t", "smoothed_ctr:mann_whitney_u",
                        "bucketed_ctr:welch_t", "bucketed_ctr:mann_whitney_u", "linearized_likes:welch_t"}
    w = experiments.welch_t_test(units, c, t).collect()[0]
    assert rep["ctr:welch_t"].statistic == pytest.approx(w.statistic, rel=1e-12)
    assert rep["ctr:welch_t"].p_value == pytest.approx(w.p_value, rel=1e-9)
    u = experiments.mann_whitney_u(units, c, t).collect()[0]
    assert rep["ctr:mann_whitney_u"].statistic == pytest.approx(u.statistic)
    buckets = experiments.bucketed_ctr(units, design.bucket_salt)
    bw = experiments.welch_t_test(buckets, c, t).collect()[0]
    assert rep["bucketed_ctr:welch_t"].statistic == pytest.approx(bw.statistic, rel=1e-12)
    for r in rep.values():
        assert r.verdict == ("significant" if r.p_value <= 0.05 else "not significant")


def test_catalog_report_is_the_same_without_a_broadcast(spark):
    t = load_tables(spark, dataset(ROOT))
    small, large = (sorted(experiments.experiment_catalog_report(t.feed, t.arms, limit).collect()) for limit in (10_000, 0))
    assert len(small) == len(large) > 0
    for a, b in zip(small, large):
        assert a[:4] == b[:4]
        assert a[4:] == pytest.approx(b[4:], rel=1e-9)


def test_smoothing_does_not_shuffle_units_by_group(spark):
    """Units are joined to the totals of a few groups where they lie, whatever Spark estimates."""
    units = spark.range(1000).selectExpr("int(id % 2) exp_group", "id user_id", "5L views", "id % 5 likes")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = experiments.smoothed_ctr(units)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(exp_group" not in plan


def test_catalog_report_matches_each_experiment(spark):
    t = load_tables(spark, dataset(ROOT))
    report = {r.experiment_id: r for r in experiments.experiment_catalog_report(t.feed, t.arms).collect()}
    ids = [r.experiment_id for r in t.arms.select("experiment_id").distinct().collect()]
    assert set(report) == set(ids)
    for eid in ids:
        d = experiments.experiment_design(t.arms, eid)
        a, b = d.group_of("control", "a"), d.group_of("treatment", "b")
        units = experiments.experiment_units(t.feed, d)
        w = experiments.welch_t_test(units, a, b).collect()[0]
        row = report[eid]
        assert (row.users_a, row.users_b) == (units.where(F.col("exp_group") == a).count(),
                                              units.where(F.col("exp_group") == b).count())
        assert row.statistic == pytest.approx(w.statistic, rel=1e-9)
        assert row.df == pytest.approx(w.df, rel=1e-9)


def test_approximate_lifecycle_is_close_to_exact(spark):
    t = load_tables(spark, dataset(ROOT))
    exact = {(r.this_week, r.status): r.num_users for r in cohorts.weekly_lifecycle(t.feed, catalog.AS_OF).collect()}
    approx = {(r.this_week, r.status): r.num_users
              for r in cohorts.weekly_lifecycle_approx(t.feed, catalog.AS_OF).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(3, 0.05 * abs(v)), (k, v, approx[k])


def test_digest_sections_equal_their_queries(spark):
    root = dataset(ROOT)
    digest = catalog.daily_digest(spark, root)
    overlap = {r.day: r for r in catalog.audience_overlap(spark, root).collect()}
    rows = digest.where("section = 'audience' AND segment = 'all'").collect()
    for r in rows:
        if r.metric in ("feed_only", "message_only", "both", "total"):
            assert r.value == getattr(overlap[r.day], r.metric)
    content = {r.day: r for r in catalog.content_metrics(spark, root).collect()}
    for r in digest.where("section = 'content' AND metric = 'reach'").collect():
        assert r.value == pytest.approx(content[r.day].reach)
    posts = {r.day: r.new_posts for r in catalog.new_posts(spark, root).collect()}
    found = {r.day: r.value for r in digest.where("metric = 'new_posts' AND section = 'content'").collect()}
    assert posts and all(found[day] == n for day, n in posts.items() if day in found)
    by_source = {(r.day, r.source or "unknown", r.service): r.stickiness for r in catalog.stickiness_by_source(spark, root).collect()}
    rows = digest.where("section = 'stickiness' AND segment != 'all'").collect()
    assert rows and all(r.value == by_source.get((r.day, r.segment, r.metric)) for r in rows if r.day in {k[0] for k in by_source})


def test_alert_job_reruns_leave_one_copy(spark):
    root = dataset(ROOT)
    first = sorted(map(str, catalog.anomaly_alert_job(spark, root).collect()))
    second = sorted(map(str, catalog.anomaly_alert_job(spark, root).collect()))
    # Six metrics of both systems and of rows without one, which are silent and count as zeros.
    assert first == second and len(first) == 18


def test_bootstrap_bounds(spark, ab):
    """Replicate CTRs stay within the users' range, centre on the pooled CTR, and spread as
    the delta method predicts for a ratio under Poisson(1) weights."""
    design, units = ab
    c, t = design.group_of("control"), design.group_of("treatment")
    reps = experiments.poisson_bootstrap(units, 2000, seed=1, groups=[c, t]).toPandas()
    u = units.toPandas()
    for g, part in reps.groupby("exp_group"):
        assert sorted(part.replicate) == list(range(1, 2001))
        ug = u[u.exp_group == g]
        pooled = ug.likes.sum() / ug.views.sum()
        delta_sd = math.sqrt(((ug.likes - pooled * ug.views) ** 2).sum()) / ug.views.sum()
        assert part.ctr.between(ug.ctr.min(), ug.ctr.max()).all()
        assert abs(part.ctr.mean() - pooled) <= 3 * part.ctr.std() / math.sqrt(len(part))
        assert abs(part.ctr.std() / delta_sd - 1) <= 0.10


def _numpy_rejection_rate(xa: np.ndarray, xb: np.ndarray, n: int, iterations: int = 10000) -> float:
    """Share of pooled t-tests at 5% that reject, on samples drawn with numpy without replacement."""
    df = 2 * n - 2
    scale = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)

    def upper_tail(t):
        x = np.linspace(0.0, t, 100_001)
        return 1.0 - 2.0 * np.trapezoid(scale * (1 + x * x / df) ** (-(df + 1) / 2), x)

    lo, hi = 0.0, 50.0
    for _ in range(60):
        mid = (lo + hi) / 2
        lo, hi = (mid, hi) if upper_tail(mid) > 0.05 else (lo, mid)
    rng = np.random.default_rng(0)
    rejected = 0
    for _ in range(iterations):
        sa, sb = rng.choice(xa, n, replace=False), rng.choice(xb, n, replace=False)
        s2 = ((n - 1) * sa.var(ddof=1) + (n - 1) * sb.var(ddof=1)) / df
        if s2 > 0 and abs(sa.mean() - sb.mean()) / math.sqrt(s2 * 2 / n) >= hi:
            rejected += 1
    return rejected / iterations


def _close_rates(ours: float, reference: float, iterations: int = 10000) -> bool:
    """Two rejection rates of independent runs agree within four standard deviations."""
    return abs(ours - reference) <= 4 * math.sqrt(2 * reference * (1 - reference) / iterations)


def test_aa_rejection_rate_matches_independent_sampling(spark):
    """The A/A rejection rate equals that of plain numpy sampling of the same units, up to
    sampling error: 10,000 pairs of samples drawn without replacement by both."""
    _, units, a, b = catalog._aa(spark, dataset(ROOT))
    n = experiments.aa_sample_size(units, [a, b])
    rate = experiments.rejection_rate(experiments.aa_test(units, a, b, iterations=10000, n=n, seed=1))
    u = units.toPandas().dropna(subset=["ctr"])
    xa, xb = u[u.exp_group == a].ctr.to_numpy(float), u[u.exp_group == b].ctr.to_numpy(float)
    reference = _numpy_rejection_rate(xa, xb, n)
    assert _close_rates(rate.collect()[0].rate, reference), reference


def test_same_group_rejection_rate_matches_independent_sampling(spark):
    """Both samples come from one group independently, so they may overlap, as numpy's two draws do."""
    _, units, a, _ = catalog._aa(spark, dataset(ROOT))
    n = experiments.aa_sample_size(units, [a])
    tests = experiments.aa_same_group(units, a, iterations=10000, n=n, seed=1)
    u = units.toPandas().dropna(subset=["ctr"])
    x = u[u.exp_group == a].ctr.to_numpy(float)
    reference = _numpy_rejection_rate(x, x, n)
    assert _close_rates(experiments.rejection_rate(tests).collect()[0].rate, reference), reference


def test_bootstrap_difference_bounds(spark, ab):
    """The mean difference centres on the unweighted pooled difference and the 95% interval
    is as wide as 3.92 delta-method standard errors of the difference."""
    design, units = ab
    c, t = design.group_of("control"), design.group_of("treatment")
    reps = experiments.poisson_bootstrap(units, 2000, seed=1, groups=[c, t])
    q = dict(experiments.bootstrap_difference(reps, c, t).collect())
    wide = reps.toPandas().pivot(index="replicate", columns="exp_group", values="ctr")
    diff = wide[t] - wide[c]
    u = units.toPandas()
    pooled, variance = {}, 0.0
    for g in (c, t):
        x = u[u.exp_group == g]
        pooled[g] = x.likes.sum() / x.views.sum()
        variance += ((x.likes - pooled[g] * x.views) ** 2).sum() / x.views.sum() ** 2
    assert q["q025"] <= q["q50"] <= q["q975"]
    assert abs(q["mean"] - (pooled[t] - pooled[c])) <= 3 * diff.std() / math.sqrt(len(diff))
    assert abs((q["q975"] - q["q025"]) / (3.92 * math.sqrt(variance)) - 1) <= 0.15


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_day_level_rows_answer_like_the_logs(spark, folder):
    """Overlap, growth, next-day retention and stickiness read only who was active on which
    day, so the logs reduced to user-days give the same answers as the raw rows."""
    from feedlens.operators import audience
    from feedlens.operators.activity import day_level_rows

    t = load_tables(spark, dataset(folder))
    fd, md = day_level_rows(t.feed, feed_log=True), day_level_rows(t.messages, feed_log=False)
    s, e = catalog.WEEK_START, catalog.WEEK_END
    pairs = [
        (audience.audience_overlap(t.feed, t.messages, s, e), audience.audience_overlap(fd, md, s, e)),
        (audience.user_growth(t.feed, t.messages, catalog.AS_OF), audience.user_growth(fd, md, catalog.AS_OF)),
        (cohorts.next_day_retention_by_source(t.feed, t.messages, s, e),
         cohorts.next_day_retention_by_source(fd, md, s, e)),
        (cohorts.stickiness_by_source(t.feed, t.messages, s, e), cohorts.stickiness_by_source(fd, md, s, e)),
    ]
    for raw, reduced in pairs:
        assert sorted(map(tuple, raw.collect()), key=str) == sorted(map(tuple, reduced.collect()), key=str)
