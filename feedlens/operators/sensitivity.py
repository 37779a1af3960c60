"""How well each way of testing CTR finds a lift of known size.

Samples come from two groups that do not differ. The likes of one side are raised by a lift, and
every test runs on every sample: the share of samples in which it reports a difference is its
power, or, without a lift, its rate of false alarms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import ratio
from feedlens.functions.stats import mann_whitney_z, normal_two_sided_p, student_two_sided_p, welch_t
from feedlens.operators.experiments import aa_samples

METHODS = ("ctr_t", "smoothed_t", "linearized_t", "ctr_u", "smoothed_u")
SAMPLES_AT_ONCE = 128
STATISTICS = ("iteration int, lift double, metric string, n_a long, mean_a double, var_a double, "
              "n_b long, mean_b double, var_b double, u double, tie_sum double")


def rank_statistics(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """U of ``a`` and the sum of ``c^3 - c`` over ties of ``c`` values, for each row of both."""
    n_a, values = a.shape[1], np.concatenate([a, b], axis=1)
    order = np.argsort(values, axis=1, kind="stable")
    ordered = np.take_along_axis(values, order, axis=1)
    place = np.arange(values.shape[1])
    new = np.diff(ordered, axis=1, prepend=-np.inf) > 0
    first = np.maximum.accumulate(np.where(new, place, 0), axis=1)
    ends = np.concatenate([new[:, 1:], np.ones((len(values), 1), bool)], axis=1)
    last = np.minimum.accumulate(np.where(ends, place, place[-1])[:, ::-1], axis=1)[:, ::-1]
    u = np.where(order < n_a, (first + last) / 2 + 1, 0).sum(axis=1) - n_a * (n_a + 1) / 2
    tied = (last - first + 1).astype(float)
    return u, (tied**2 - 1).sum(axis=1)


def _metrics(views: np.ndarray, likes: np.ndarray, control_rate: np.ndarray, smoothing: float) -> dict[str, np.ndarray]:
    """The three measures of every user, with a row for each sample."""
    own_rate = likes.sum(axis=1, keepdims=True) / views.sum(axis=1, keepdims=True)
    return {"ctr": likes / views, "smoothed": (likes + smoothing * own_rate) / (views + smoothing),
            "linearized": likes - control_rate * views}


def test_sensitivity(units: DataFrame, a, b, lifts: tuple[float, ...], iterations: int = 10000, n: int | None = None,
                     seed: int = 1, alpha: float = 0.05, smoothing: float = 5.0, group_col: str = "exp_group") -> DataFrame:
    """Share of samples in which each method finds each lift, one row per method and lift.

    Samples are those of ``aa_test``. A lift multiplies the likes of all users drawn from ``b``. The methods
    are Welch's test (``_t``) and the Mann-Whitney test (``_u``) of plain, smoothed and linearized CTR. A sample whose
    p-value is undefined counts as one without a finding, as do all samples of an empty group.
    """
    samples = aa_samples(units, a, b, iterations, n, seed, group_col=group_col, more=("views", "likes"))

    def side(group):
        return F.sort_array(F.collect_list(F.when(F.col(group_col) == F.lit(group), F.struct("views", "likes"))))

    # A sample has n users a side, so these lists are short however large the groups are.
    drawn = (samples.groupBy("iteration").agg(side(a).alias("a"), side(b).alias("b")).where("size(a) > 0 and size(b) > 0")
             .select("iteration", "a.views", "a.likes", F.col("b.views").alias("views_b"), F.col("b.likes").alias("likes_b")))

    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (batch[i:i + SAMPLES_AT_ONCE] for batch in batches for i in range(0, len(batch), SAMPLES_AT_ONCE)):
            views, likes, views_b, likes_b = (np.stack(part[c]).astype(float) for c in part.columns[1:])
            rate = likes.sum(axis=1, keepdims=True) / views.sum(axis=1, keepdims=True)
            of_a = _metrics(views, likes, rate, smoothing)
            for lift in lifts:
                of_b = _metrics(views_b, likes_b * (1 + lift), rate, smoothing)
                for metric, x in of_a.items():
                    y = of_b[metric]
                    u, tie_sum = rank_statistics(x, y)
                    moments = {f"{name}_{s}": value for s, v in (("a", x), ("b", y)) for name, value in (
                        ("n", v.shape[1]), ("mean", v.mean(axis=1)),
                        ("var", v.var(axis=1, ddof=1) if v.shape[1] > 1 else np.nan))}
                    yield pd.DataFrame({"iteration": part["iteration"].to_numpy(), "lift": lift, "metric": metric,
                                        **moments, "u": u, "tie_sum": tie_sum})

    t, df = welch_t("n_a", "mean_a", "var_a", "n_b", "mean_b", "var_b")
    by_rank = normal_two_sided_p(mann_whitney_z("u", "n_a", "n_b", "tie_sum"))
    tests = F.explode(F.array(F.struct(F.lit("_t").alias("test"), student_two_sided_p(t, df).alias("p")),
                              F.struct(F.lit("_u").alias("test"), by_rank.alias("p"))))
    found = (drawn.mapInPandas(statistics, STATISTICS).select("lift", "metric", tests.alias("of"))
             .groupBy(F.concat("metric", "of.test").alias("method"), "lift")
             .agg(F.count_if(F.col("of.p") <= alpha).alias("found")))
    cases = (units.sparkSession.range(1)
             .select(F.explode(F.array(*map(F.lit, METHODS))).alias("method"), F.lit(iterations).cast("long").alias("iterations"))
             .withColumn("lift", F.explode(F.array(*(F.lit(float(x)) for x in lifts)))))
    return (cases.join(found, ["method", "lift"], "left").withColumn("detected", F.coalesce("found", F.lit(0)).cast("long"))
            .select("method", "lift", "iterations", "detected", ratio("detected", "iterations").alias("rate")))
