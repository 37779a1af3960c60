"""Hash buckets, seeded draws, the Poisson bootstrap and A/A sampling.

Draws must be pure functions of (seed, keys): the same on any partitioning, so a rerun
after a lost executor reproduces them. Samples must be exact: n distinct units per side.
"""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from feedlens.functions.hashing import hash_bucket, poisson1, uniform
from feedlens.operators import experiments


def test_hash_bucket_matches_md5(spark):
    ids = [0, 1, 7, 123456789, 2 ** 40 + 3, 2 ** 62 + 11, 9_007_199_254_740_993]
    df = spark.createDataFrame([(i,) for i in ids], "user_id long")
    for salt, n in [("exp-salt", 50), ("", 7), ("x" * 40, 2 ** 31 - 1)]:
        got = dict(df.select("user_id", hash_bucket("user_id", salt, n).alias("b")).collect())
        for i in ids:
            want = int(hashlib.md5(f"{i}-{salt}".encode()).hexdigest(), 16) % n
            assert got[i] == want, (i, salt, n)


def test_hash_bucket_rejects_bad_counts():
    with pytest.raises(ValueError):
        hash_bucket("user_id", "s", 0)


def test_draws_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).withColumnRenamed("id", "user_id")
    draw = lambda df: dict(df.select("user_id", uniform(7, "user_id").alias("u")).collect())
    one = draw(base.coalesce(1))
    many = draw(base.repartition(13))
    assert one == many
    assert all(0.0 <= u < 1.0 for u in one.values())
    assert abs(sum(one.values()) / len(one) - 0.5) < 0.02


def test_poisson_weights_have_mean_and_variance_one(spark):
    w = (spark.range(0, 200_000).select(poisson1(uniform(3, "id")).alias("w"))
         .agg(F.avg("w").alias("m"), F.var_samp("w").alias("v"), F.min("w").alias("lo")).collect()[0])
    assert w.lo == 0
    assert w.m == pytest.approx(1.0, abs=0.01)
    assert w.v == pytest.approx(1.0, abs=0.02)


def _units(spark, n_a=300, n_b=200):
    """Per-user views and likes of two groups, made up for this test."""
    rows = [(1, i, 20, (i * 7) % 9) for i in range(n_a)] + [(2, 10_000 + i, 20, (i * 5) % 9) for i in range(n_b)]
    return spark.createDataFrame(rows, "exp_group int, user_id long, views long, likes long").withColumn(
        "ctr", F.col("likes") / F.col("views"))


def test_bootstrap_is_reproducible_and_centred(spark):
    units = _units(spark)
    a = experiments.poisson_bootstrap(units, replicates=200, seed=5)
    b = experiments.poisson_bootstrap(units.repartition(7), replicates=200, seed=5)
    rows_a = sorted(a.collect())
    assert rows_a == sorted(b.collect())
    assert len(rows_a) == 400
    pooled = {1: sum((i * 7) % 9 for i in range(300)) / (300 * 20), 2: sum((i * 5) % 9 for i in range(200)) / 4000}
    for g in (1, 2):
        vals = [r.ctr for r in rows_a if r.exp_group == g]
        assert sum(vals) / len(vals) == pytest.approx(pooled[g], rel=0.02)


def test_bootstrap_difference_quantiles_are_ordered(spark):
    reps = experiments.poisson_bootstrap(_units(spark), replicates=300, seed=2)
    q = dict(experiments.bootstrap_difference(reps, 1, 2).collect())
    assert q["q025"] <= q["q50"] <= q["q975"]


def test_aa_samples_are_exact_and_stable(spark):
    units = _units(spark)
    s = experiments.aa_samples(units, 1, 2, iterations=40, n=50, seed=9)
    per = s.groupBy("iteration", "exp_group").agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("d"))
    counts = per.collect()
    assert len(counts) == 80
    assert all(r.n == 50 and r.d == 50 for r in counts)
    again = experiments.aa_samples(units.repartition(5), 1, 2, iterations=40, n=50, seed=9)
    assert sorted(s.collect()) == sorted(again.collect())
    other = experiments.aa_samples(units, 1, 2, iterations=40, n=50, seed=10)
    assert sorted(s.collect()) != sorted(other.collect())


def test_aa_on_one_population_rejects_near_alpha(spark):
    """Two groups drawn from the same distribution: about alpha of the tests reject."""
    rows = [(1 + (i % 2), i, 10 + i % 13, (i * 2654435761) % 11) for i in range(4000)]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, views long, likes long").withColumn(
        "ctr", F.col("likes") / F.col("views"))
    tests = experiments.aa_test(units, 1, 2, iterations=400, n=100, seed=4)
    rate = experiments.rejection_rate(tests, 0.05).collect()[0]
    assert rate.iterations == 400
    assert 0.01 <= rate.rate <= 0.10


def test_uniform_control_is_rejected_often(spark):
    """A skewed group (most CTRs low, a few high) differs from a uniform pool over its range."""
    rows = [(1, i, 20, 18 if i % 10 == 0 else 1 + i % 3) for i in range(600)]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, views long, likes long").withColumn(
        "ctr", F.col("likes") / F.col("views"))
    tests = experiments.aa_uniform_control(units, 1, pool_size=2000, iterations=100, n=100, seed=1)
    assert experiments.rejection_rate(tests, 0.05).collect()[0].rate > 0.5


def test_same_group_may_overlap_and_identical_draws_give_p_one(spark):
    units = _units(spark)
    tests = experiments.aa_same_group(units, 1, iterations=30, n=300, seed=3).collect()
    # n equals the whole group, so both sides hold every unit: identical samples, which
    # differ only by the order of floating-point sums.
    assert all(abs(r.statistic) < 1e-9 and r.p_value == pytest.approx(1.0) for r in tests)


def test_extreme_resamples_keep_only_low_p_iterations(spark):
    units = _units(spark)
    samples = experiments.aa_samples(units, 1, 2, iterations=50, n=40, seed=1)
    tests = experiments.aa_test(units, 1, 2, samples=samples)
    threshold = sorted(r.p_value for r in tests.collect())[4]
    out = experiments.extreme_resamples(tests, samples, threshold)
    low = {r.iteration for r in tests.where(F.col("p_value") <= threshold).collect()}
    assert {r.iteration for r in out.select("iteration").distinct().collect()} == low
    assert out.count() == len(low) * 80
    assert math.isfinite(threshold)
