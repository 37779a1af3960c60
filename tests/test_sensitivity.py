"""The rate at which tests find a lift, against tests of the same samples one by one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedlens.operators import experiments, sensitivity


def test_rank_statistics_equal_counting_pairs():
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 6, (20, 7)).astype(float), draw.integers(0, 6, (20, 9)).astype(float)
    u, tie_sum = sensitivity.rank_statistics(a, b)
    for k in range(20):
        wins = (a[k][:, None] > b[k]).sum() + (a[k][:, None] == b[k]).sum() / 2
        counts = np.unique(np.concatenate([a[k], b[k]]), return_counts=True)[1]
        assert u[k] == wins and tie_sum[k] == (counts**3 - counts).sum()


def test_found_lifts_equal_single_tests(spark):
    """Per-user counts are made up for this test."""
    rows = [(1 + i % 2, i, 10 + i % 13, (i * 2654435761) % 7) for i in range(900)]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, views long, likes long").withColumn(
        "ctr", F.col("likes") / F.col("views")).cache()
    result = {(r.method, r.lift): r for r in sensitivity.test_sensitivity(units, 1, 2, (0.0, 0.5), 60, 80, seed=3).collect()}
    assert len(result) == 10 and all(r.iterations == 60 and r.rate == r.detected / 60 for r in result.values())
    samples = experiments.aa_samples(units, 1, 2, 60, 80, seed=3, more=("views", "likes"))
    for lift in (0.0, 0.5):
        likes = F.col("likes") * F.when(F.col("exp_group") == 2, 1 + lift).otherwise(1.0)
        lifted = samples.withColumn("likes", likes).withColumn("ctr", F.col("likes") / F.col("views"))
        own = F.sum("likes").over(Window.partitionBy("iteration", "exp_group")) / F.sum("views").over(Window.partitionBy("iteration", "exp_group"))
        lifted = lifted.withColumn("smoothed", (F.col("likes") + 5 * own) / (F.col("views") + 5)).withColumn("own", own)
        control = F.max(F.when(F.col("exp_group") == 1, F.col("own"))).over(Window.partitionBy("iteration"))
        lifted = lifted.withColumn("linearized", F.col("likes") - control * F.col("views")).cache()
        for method in sensitivity.METHODS:
            metric, kind = method.split("_")
            test = experiments.welch_t_test if kind == "t" else experiments.mann_whitney_u
            p = test(lifted, 1, 2, metric, by=["iteration"])
            assert result[method, lift].detected == p.where("p_value <= 0.05").count(), (method, lift)


def test_empty_groups_find_nothing(spark):
    none = spark.createDataFrame([], "exp_group int, user_id long, views long, likes long, ctr double")
    rows = sensitivity.test_sensitivity(none, 1, 2, (0.1,), 5).collect()
    assert sorted(r.method for r in rows) == sorted(sensitivity.METHODS)
    assert all((r.iterations, r.detected, r.rate) == (5, 0, 0.0) for r in rows)
