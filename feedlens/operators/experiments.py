"""A/A and A/B experiment analysis on per-user units.

The unit table has one row per (exp_group, user_id) with views, likes and CTR. It is
never collected: every test reduces it to sufficient statistics with one aggregate
(count, mean and sample variance per side), and resampling turns replicates and
iterations into rows keyed by ``replicate`` / ``iteration`` that are aggregated the
same way. Draws follow from the seed, the iteration or replicate, the side and the user,
so results do not depend on partitioning or on retries after a lost executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import ratio
from feedlens.functions.hashing import hash_bucket, uniform
from feedlens.functions.stats import (
    chi_square_upper_p,
    mann_whitney_z,
    normal_two_sided_p,
    student_t,
    student_two_sided_p,
    welch_t,
)
from feedlens.operators.activity import counted_feed
from feedlens.session import materialize

MAX_BROADCAST_ROWS = 10_000
USER_PARTS = 64  # parts of each group's users where the catalogue is too large to broadcast
NUMBERING_BLOCKS = 1024


# ---------------------------------------------------------------- design and units

@dataclass(frozen=True)
class ExperimentDesign:
    """One experiment of the catalogue: its groups, arm names, dates and bucketing salt."""

    experiment_id: int
    name: str
    arms: dict[int, str]
    start_date: object
    end_date: object
    bucket_salt: str

    def group_of(self, *arm_names: str) -> int:
        for g, arm in self.arms.items():
            if arm in arm_names:
                return g
        raise KeyError(f"experiment {self.experiment_id} has no arm among {arm_names}")


def experiment_design(arms: DataFrame, experiment_id: int) -> ExperimentDesign:
    """Read one experiment's rows from the catalogue (two rows per experiment)."""
    rows = arms.where(F.col("experiment_id") == F.lit(experiment_id)).collect()
    if not rows:
        raise KeyError(f"experiment {experiment_id} is not in the catalogue")
    return ExperimentDesign(
        experiment_id=experiment_id,
        name=rows[0]["experiment_name"],
        arms={r["exp_group"]: r["arm"] for r in rows},
        start_date=min(r["start_date"] for r in rows),
        end_date=max(r["end_date"] for r in rows),
        bucket_salt=rows[0]["bucket_salt"],
    )


def user_ctr(feed: DataFrame, groups: dict[int, str] | list[int], start, end) -> DataFrame:
    """Views, likes and unrounded CTR per (exp_group, user) over inclusive UTC dates.

    ``groups`` lists the groups, or maps each to its arm name. A user seen in two groups
    has a unit in each; rows without a group are ignored.
    """
    arm_names = groups if isinstance(groups, dict) else {g: None for g in groups}
    rows = counted_feed(feed, start, end, columns=["exp_group"]).where(F.col("exp_group").isin(*arm_names.keys()))
    units = rows.groupBy("exp_group", "user_id").agg(
        F.count_if(F.col("action") == "view").cast("long").alias("views"),
        F.count_if(F.col("action") == "like").cast("long").alias("likes"))
    arm = F.create_map(*[x for g, a in arm_names.items() for x in (F.lit(g), F.lit(a))])[F.col("exp_group")]
    return units.select("exp_group", arm.cast("string").alias("arm"), "user_id", "views", "likes",
                        ratio("likes", "views").alias("ctr"))


def experiment_units(feed: DataFrame, design: ExperimentDesign) -> DataFrame:
    return user_ctr(feed, design.arms, design.start_date, design.end_date)


def group_summary(units: DataFrame, group_col: str = "exp_group") -> DataFrame:
    """Units per group, their summed views and likes, and the pooled CTR."""
    return (units.groupBy(group_col)
            .agg(F.count("*").alias("users"), F.sum("views").cast("long").alias("views"),
                 F.sum("likes").cast("long").alias("likes"))
            .withColumn("pooled_ctr", ratio("likes", "views")))


# ---------------------------------------------------------------- two-sample tests

def _valid(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def _moments(units: DataFrame, metric: str, group_col: str, a, b, by: list[str]) -> DataFrame:
    x = F.col(metric).cast("double")
    in_a = (F.col(group_col) == F.lit(a)) & _valid(x)
    in_b = (F.col(group_col) == F.lit(b)) & _valid(x)
    grouped = units.groupBy(*by) if by else units
    return grouped.agg(
        F.count(F.when(in_a, x)).alias("n_a"), F.avg(F.when(in_a, x)).alias("mean_a"),
        F.var_samp(F.when(in_a, x)).alias("var_a"),
        F.count(F.when(in_b, x)).alias("n_b"), F.avg(F.when(in_b, x)).alias("mean_b"),
        F.var_samp(F.when(in_b, x)).alias("var_b"))


def _t_result(moments: DataFrame, by: list[str], pooled: bool) -> DataFrame:
    stat = student_t if pooled else welch_t
    t, df = stat("n_a", "mean_a", "var_a", "n_b", "mean_b", "var_b")
    return moments.select(*by, t.alias("statistic"), df.alias("df"),
                          student_two_sided_p(t, df).alias("p_value"), "n_a", "n_b")


def student_t_test(units: DataFrame, a, b, metric: str = "ctr", group_col: str = "exp_group",
                   by: list[str] | None = None) -> DataFrame:
    """Pooled-variance two-sided t-test of ``metric`` between groups ``a`` and ``b`` (NULLs skipped)."""
    by = list(by or [])
    return _t_result(_moments(units, metric, group_col, a, b, by), by, pooled=True)


def welch_t_test(units: DataFrame, a, b, metric: str = "ctr", group_col: str = "exp_group",
                 by: list[str] | None = None) -> DataFrame:
    """Unequal-variance two-sided t-test of ``metric`` between groups ``a`` and ``b``."""
    by = list(by or [])
    return _t_result(_moments(units, metric, group_col, a, b, by), by, pooled=False)


def mann_whitney_u(units: DataFrame, a, b, metric: str = "ctr", group_col: str = "exp_group",
                   by: list[str] | None = None, range_buckets: int = 64) -> DataFrame:
    """Two-sided Mann-Whitney test, U of sample ``a``, normal approximation with tie and
    continuity corrections.

    U needs, for every distinct value, the number of ``b`` observations below it -- a
    global prefix sum. It is computed in two levels so no step runs as a single task:
    distinct values are cut into value ranges at approximate quantiles, range totals
    (a few rows per ``by`` group) give each range its offset, and a window partitioned
    by range adds the running count inside it.
    """
    by = list(by or [])
    x = F.col(metric).cast("double")
    vals = materialize(units.where(F.col(group_col).isin(a, b) & _valid(x))
                       .groupBy(*by, x.alias("value"))
                       .agg(F.count_if(F.col(group_col) == F.lit(a)).cast("double").alias("ca"),
                            F.count_if(F.col(group_col) == F.lit(b)).cast("double").alias("cb")))
    probs = [i / range_buckets for i in range(1, range_buckets)]
    cuts = sorted(set(vals.approxQuantile("value", probs, 0.001))) if range_buckets > 1 else []
    rng = F.lit(0)
    for c in cuts:
        rng = rng + (F.col("value") > F.lit(float(c))).cast("int")
    vals = vals.withColumn("range_id", rng)
    totals = vals.groupBy(*by, "range_id").agg(F.sum("cb").alias("range_b"))
    order_w = (Window.partitionBy(*by) if by else Window).orderBy("range_id")
    offsets = totals.withColumn(
        "offset_b", F.coalesce(F.sum("range_b").over(order_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    inner_w = Window.partitionBy(*by, "range_id").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (vals.join(offsets.select(*by, "range_id", "offset_b"), [*by, "range_id"])
              .withColumn("below_b", F.col("offset_b") + F.coalesce(F.sum("cb").over(inner_w), F.lit(0.0))))
    c = F.col("ca") + F.col("cb")
    grouped = ranked.groupBy(*by) if by else ranked
    stats = grouped.agg(
        F.sum(F.col("ca") * (F.col("below_b") + F.col("cb") / 2)).alias("statistic"),
        F.sum("ca").cast("long").alias("n_a"), F.sum("cb").cast("long").alias("n_b"),
        F.sum(c * c * c - c).alias("tie_sum"))
    z = mann_whitney_z("statistic", "n_a", "n_b", "tie_sum")
    return stats.select(*by, "statistic", z.alias("z"), normal_two_sided_p(z).alias("p_value"), "n_a", "n_b")


# ---------------------------------------------------------------- metric transforms

def smoothed_ctr(units: DataFrame, alpha: float = 5.0, group_col: str = "exp_group") -> DataFrame:
    """Per-unit CTR smoothed toward the pooled CTR ``g`` of the unit's own group:
    ``(likes + alpha * g) / (views + alpha)``; a unit without views gets ``g``.

    The totals, one row per group, are computed once and broadcast if they are few.
    """
    g = materialize(group_summary(units, group_col).select(group_col, F.col("pooled_ctr").alias("_g")))
    return (units.join(F.broadcast(g) if g.count() <= MAX_BROADCAST_ROWS else g, group_col)
            .select(group_col, "user_id", "views", "likes",
                    F.try_divide(F.col("likes") + F.lit(float(alpha)) * F.col("_g"),
                                 F.col("views") + F.lit(float(alpha))).alias("smoothed_ctr")))


def user_buckets(units: DataFrame, salt: str, buckets: int = 50, group_col: str = "exp_group") -> DataFrame:
    """Salted MD5 bucket of every unit."""
    return units.select(group_col, "user_id", hash_bucket("user_id", salt, buckets).alias("bucket"))


def bucketed_ctr(units: DataFrame, salt: str, buckets: int = 50, group_col: str = "exp_group") -> DataFrame:
    """Pooled CTR per (group, hash bucket of users)."""
    return (units.withColumn("bucket", hash_bucket("user_id", salt, buckets))
            .groupBy(group_col, "bucket")
            .agg(F.count("*").alias("users"), F.sum("views").cast("long").alias("views"),
                 F.sum("likes").cast("long").alias("likes"))
            .withColumn("ctr", ratio("likes", "views")))


def linearized_likes(units: DataFrame, control, treatment, group_col: str = "exp_group") -> DataFrame:
    """``likes - c * views`` per unit of both groups, with ``c`` the control's pooled CTR.

    ``c`` is a scalar subquery, evaluated once and shipped to every task as a constant.
    """
    c = (units.where(F.col(group_col) == F.lit(control))
         .agg(ratio(F.sum("likes"), F.sum("views")).alias("c")).scalar())
    return (units.where(F.col(group_col).isin(control, treatment))
            .select(group_col, "user_id", "views", "likes",
                    (F.col("likes") - c * F.col("views")).alias("lin_likes")))


def metric_histogram(units: DataFrame, metric: str = "ctr", bins: int = 50,
                     group_col: str = "exp_group") -> DataFrame:
    """Equal-width histogram per group with edges shared by all groups.

    Bin ``floor((x - lo) / width) + 1``; the maximum goes to the last bin, and all values
    fall in bin 1 when every value is the same.
    """
    x = F.col(metric).cast("double")
    valid = units.where(_valid(x))
    lo = valid.agg(F.min(x)).scalar()
    hi = valid.agg(F.max(x)).scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor(F.try_divide(x - lo, width)).cast("int") + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    counts = valid.groupBy(group_col, b.alias("bin")).agg(F.count("*").alias("count"))
    return counts.select(group_col, "bin",
                         (lo + (F.col("bin") - 1) * width).alias("bin_low"),
                         F.when(hi == lo, hi).otherwise(lo + F.col("bin") * width).alias("bin_high"),
                         "count")


# ---------------------------------------------------------------- bootstrap

def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = 1, groups: list | None = None,
                      group_col: str = "exp_group") -> DataFrame:
    """Pooled CTR per (replicate, group) under independent Poisson(1) weights per unit.

    Units with equal views and likes matter only through the sum of their weights, and m weights of mean 1 sum to a
    Poisson number of mean m. So each different pair of counts is drawn once per replicate, and the
    work grows with these pairs, not with units. Draws follow from ``seed`` and the pair, and sums are whole numbers, which
    keeps reruns identical on any partitioning.
    """
    u = units if groups is None else units.where(F.col(group_col).isin(*groups))
    pairs = u.where(F.col(group_col).isNotNull()).groupBy(group_col, "views", "likes").agg(F.count("*").alias("n"))
    kind = units.schema[group_col].dataType.simpleString()

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[object, np.ndarray] = {}
        for batch in batches:
            for group, views, likes, n in batch.itertuples(index=False):
                key = f"{seed} {group} {views} {likes}".encode()
                weights = np.random.default_rng(list(key)).poisson(n, replicates)
                total = sums.setdefault(group, np.zeros((2, replicates), np.int64))
                total += weights * np.array([[likes], [views]], np.int64)
        for group, (likes, views) in sums.items():
            yield pd.DataFrame({"replicate": np.arange(1, replicates + 1, dtype=np.int32), "unit_group": group,
                                "w_likes": likes, "w_views": views})

    drawn = pairs.mapInPandas(draw, f"replicate int, unit_group {kind}, w_likes long, w_views long")
    sums = drawn.groupBy("replicate", "unit_group").agg(F.sum("w_likes").alias("w_likes"), F.sum("w_views").alias("w_views"))
    return sums.select("replicate", F.col("unit_group").alias(group_col), ratio("w_likes", "w_views").alias("ctr"))


def bootstrap_difference(replicates: DataFrame, control, treatment, group_col: str = "exp_group") -> DataFrame:
    """Treatment minus control CTR per replicate, summarised as q025, q50, q975 and mean."""
    diff = (replicates.groupBy("replicate")
            .agg((F.max(F.when(F.col(group_col) == F.lit(treatment), F.col("ctr")))
                  - F.max(F.when(F.col(group_col) == F.lit(control), F.col("ctr")))).alias("diff")))
    s = diff.agg(F.percentile("diff", [0.025, 0.5, 0.975]).alias("q"), F.avg("diff").alias("mean"))
    return s.select(F.explode(F.array(
        F.struct(F.lit("q025").alias("statistic"), F.col("q")[0].alias("value")),
        F.struct(F.lit("q50").alias("statistic"), F.col("q")[1].alias("value")),
        F.struct(F.lit("q975").alias("statistic"), F.col("q")[2].alias("value")),
        F.struct(F.lit("mean").alias("statistic"), F.col("mean").alias("value")),
    )).alias("r")).select("r.statistic", "r.value")


# ---------------------------------------------------------------- A/A resampling

def aa_sample_size(units: DataFrame, groups: list, metric: str = "ctr", group_col: str = "exp_group",
                   n_max: int = 500, fraction: float = 0.1) -> int:
    """``n_max``, or a tenth of the smallest group's valid units when that is smaller.

    A t-test needs two values per side, so ``n`` is at least 2 whenever the smallest
    group has two valid units (small groups would otherwise round down to nothing).
    """
    x = F.col(metric).cast("double")
    counts = (units.where(F.col(group_col).isin(*groups) & _valid(x))
              .groupBy(group_col).count().collect())
    sizes = {r[group_col]: r["count"] for r in counts}
    smallest = min(sizes.get(g, 0) for g in groups)
    return min(smallest, max(2, min(n_max, int(smallest * fraction))))


def _numbered(pool: DataFrame) -> DataFrame:
    """``pool`` with ``number``, which counts the rows of each side from 0.

    Rows are numbered within blocks of hashed users, and the sizes of the blocks before give
    each block its start, so no task has to order a whole side.
    """
    blocks = pool.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(NUMBERING_BLOCKS)))
    before = Window.partitionBy("side").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocks.groupBy("side", "block").count()
              .select("side", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("side", "block").orderBy("user_id", "value"))
    return (blocks.withColumn("inside", inside).join(starts, ["side", "block"])
            .select(*pool.columns, (F.col("start") + F.col("inside") - 1).alias("number")))


def _draw_samples(pool: DataFrame, sizes: dict, iterations: int, n: int, seed: int,
                  partitions: int | None) -> DataFrame:
    """``n`` distinct rows per (iteration, side), uniformly without replacement.

    The rows of each side are numbered once. Every (iteration, side) then draws ``n`` different
    numbers from a generator seeded with both, so the work grows with the draws and not with
    iterations times units, and a repeated task draws the same.
    """
    @F.pandas_udf("array<long>")
    def numbers(iteration: pd.Series, turn: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([
            np.random.default_rng([seed % 2**64, i, k]).choice(total, min(n, total), replace=False, shuffle=False)
            for i, k, total in zip(iteration, turn, size)])

    spark = pool.sparkSession
    sides = F.array(*(F.struct(F.lit(side).cast(pool.schema["side"].dataType).alias("side"), F.lit(k).alias("turn"),
                               F.lit(size).alias("size")) for k, (side, size) in enumerate(sizes.items())))
    draws = (spark.range(1, iterations + 1, 1, partitions or max(8, spark.sparkContext.defaultParallelism * 2))
             .select(F.col("id").cast("int").alias("iteration"), F.explode(sides).alias("of"))
             .select("iteration", "of.side", F.explode(numbers("iteration", "of.turn", "of.size")).alias("number")))
    return materialize(draws.join(_numbered(pool), ["side", "number"]).select("iteration", *pool.columns))


def _aa_tests(samples: DataFrame, side_a, side_b) -> DataFrame:
    m = _moments(samples.withColumnRenamed("value", "_v"), "_v", "side", side_a, side_b, ["iteration"])
    return _t_result(m, ["iteration"], pooled=True).select("iteration", "statistic", "p_value")


def aa_samples(units: DataFrame, a, b, iterations: int = 10000, n: int | None = None, seed: int = 1,
               metric: str = "ctr", group_col: str = "exp_group", partitions: int | None = None,
               more: tuple[str, ...] = ()) -> DataFrame:
    """The A/A draws: per iteration, ``n`` units of each group without replacement.

    Columns: iteration, exp_group, user_id, ctr (the metric sampled), and those of the units that ``more`` names.
    """
    x = F.col(metric).cast("double")
    if n is None:
        n = aa_sample_size(units, [a, b], metric, group_col)
    pool = materialize(units.where(F.col(group_col).isin(a, b) & _valid(x))
                       .select(F.col(group_col).alias("side"), "user_id", x.alias("value"), *more))
    sizes = {r["side"]: r["count"] for r in pool.groupBy("side").count().collect()}
    samples = _draw_samples(pool, {a: sizes.get(a, 0), b: sizes.get(b, 0)}, iterations, n, seed, partitions)
    return samples.select("iteration", F.col("side").alias(group_col), "user_id", F.col("value").alias(metric), *more)


def aa_test(units: DataFrame, a, b, iterations: int = 10000, n: int | None = None, seed: int = 1,
            metric: str = "ctr", group_col: str = "exp_group", samples: DataFrame | None = None) -> DataFrame:
    """Repeated pooled-variance t-tests on equal-size samples of two groups: one row per iteration."""
    s = samples if samples is not None else aa_samples(units, a, b, iterations, n, seed, metric, group_col)
    return _aa_tests(s.select("iteration", F.col(group_col).alias("side"), "user_id",
                              F.col(metric).alias("value")), a, b)


def rejection_rate(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Share of iterations whose p-value is at or below ``alpha``."""
    return (tests.agg(F.count("*").alias("iterations"),
                      F.count_if(F.col("p_value") <= F.lit(alpha)).cast("long").alias("rejected"))
            .withColumn("rate", ratio("rejected", "iterations")))


def aa_same_group(units: DataFrame, group, iterations: int = 10000, n: int | None = None, seed: int = 1,
                  metric: str = "ctr", group_col: str = "exp_group") -> DataFrame:
    """A/A check drawing both samples independently from one group (they may overlap)."""
    x = F.col(metric).cast("double")
    if n is None:
        n = aa_sample_size(units, [group], metric, group_col)
    base = materialize(units.where((F.col(group_col) == F.lit(group)) & _valid(x))
                       .select("user_id", x.alias("value")))
    size = base.count()
    pool = (base.withColumn("side", F.explode(F.array(F.lit(1), F.lit(2))))
            .select("side", "user_id", "value"))
    samples = _draw_samples(pool, {1: size, 2: size}, iterations, n, seed, None)
    return _aa_tests(samples, 1, 2)


def aa_uniform_control(units: DataFrame, group, pool_size: int = 8500, iterations: int = 10000,
                       n: int | None = None, seed: int = 1, metric: str = "ctr",
                       group_col: str = "exp_group") -> DataFrame:
    """Sensitivity check: the group's units against a uniform pool spanning its metric range.

    The pool holds ``pool_size`` seeded uniform values between the group's smallest and
    largest metric; a sound set-up rejects this comparison often.
    """
    x = F.col(metric).cast("double")
    if n is None:
        n = aa_sample_size(units, [group], metric, group_col)
    base = materialize(units.where((F.col(group_col) == F.lit(group)) & _valid(x)))
    lo = base.agg(F.min(x)).scalar()
    hi = base.agg(F.max(x)).scalar()
    spark = units.sparkSession
    uniform_pool = (spark.range(1, pool_size + 1)
                    .select(F.lit(2).alias("side"), F.col("id").alias("user_id"),
                            (lo + (hi - lo) * uniform(seed, F.lit("pool"), "id")).alias("value")))
    own = base.select(F.lit(1).alias("side"), "user_id", x.alias("value"))
    size = own.count()
    samples = _draw_samples(own.unionByName(uniform_pool), {1: size, 2: pool_size}, iterations, n, seed, None)
    return _aa_tests(samples, 1, 2)


def extreme_resamples(tests: DataFrame, samples: DataFrame, threshold: float = 0.001) -> DataFrame:
    """The sampled units of every iteration with ``p_value <= threshold``."""
    low = tests.where(F.col("p_value") <= F.lit(threshold)).select("iteration", "p_value")
    return samples.join(low, "iteration").select("iteration", "exp_group", "user_id", "ctr", "p_value")


# ---------------------------------------------------------------- reports

def experiment_report(units: DataFrame, control, treatment, salt: str, alpha: float = 0.05,
                      buckets: int = 50, smoothing: float = 5.0, group_col: str = "exp_group") -> DataFrame:
    """One row per analysis method: raw, smoothed and bucketed CTR by Welch t and
    Mann-Whitney U, and linearized likes by Welch t, with a verdict at ``alpha``.

    The four metrics are stacked in one long table and each test runs once over it,
    grouped by metric. The units are computed once and reused by every method.
    """
    u = materialize(units.where(F.col(group_col).isin(control, treatment)))
    raw = u.select(F.lit("ctr").alias("metric"), group_col, F.col("ctr").alias("value"))
    smooth = smoothed_ctr(u, smoothing, group_col).select(
        F.lit("smoothed_ctr").alias("metric"), group_col, F.col("smoothed_ctr").alias("value"))
    bucket = bucketed_ctr(u, salt, buckets, group_col).select(
        F.lit("bucketed_ctr").alias("metric"), group_col, F.col("ctr").alias("value"))
    lin = linearized_likes(u, control, treatment, group_col).select(
        F.lit("linearized_likes").alias("metric"), group_col, F.col("lin_likes").alias("value"))
    long = raw.unionByName(smooth).unionByName(bucket).unionByName(lin)
    t = (welch_t_test(long, control, treatment, "value", group_col, by=["metric"])
         .select("metric", F.lit("welch_t").alias("test"), "statistic", "p_value", "n_a", "n_b"))
    mw = (mann_whitney_u(long.where(F.col("metric") != "linearized_likes"), control, treatment, "value",
                         group_col, by=["metric"])
          .select("metric", F.lit("mann_whitney_u").alias("test"), "statistic", "p_value", "n_a", "n_b"))
    out = t.unionByName(mw)
    return out.select(F.concat_ws(":", "metric", "test").alias("method"), "metric", "test", "statistic",
                      "p_value", "n_a", "n_b",
                      F.when(F.col("p_value") <= F.lit(alpha), "significant")
                      .when(F.col("p_value").isNotNull(), "not significant").alias("verdict"))


def _during_experiments(daily: DataFrame, catalogue: DataFrame, max_broadcast_arms: int) -> DataFrame:
    """Rows of users per group and ``day``, joined to every experiment their group was in that day.

    The catalogue is broadcast when its row count, checked first, is at most
    ``max_broadcast_arms``. Otherwise both sides are shuffled, and as exp_group has few
    values, each group's users are dealt over ``USER_PARTS`` parts, with a copy of the
    catalogue for each.
    """
    on = ["exp_group"]
    if catalogue.count() <= max_broadcast_arms:
        catalogue = F.broadcast(catalogue)
    else:
        on.append("part")
        daily = daily.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(USER_PARTS)).cast("int"))
        catalogue = catalogue.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(USER_PARTS - 1))))
    return daily.join(catalogue, on).where(F.col("day").between(F.col("start_date"), F.col("end_date")))


def split_check(feed: DataFrame, arms: DataFrame, max_broadcast_arms: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Whether each experiment's users were split evenly: a chi-square test of its groups' sizes.

    ``mixed_users`` were seen in more than one group, which an intact split never shows.
    The statistic ``sum((n - m)^2 / m)`` is taken as ``(arms * sum(n^2) - users^2) / users``
    with an exact numerator. It is NULL without users or with a single group.
    """
    dates = arms.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    days = (counted_feed(feed, dates["lo"], dates["hi"], dedupe=False, columns=["exp_group"]).where(F.col("exp_group").isNotNull())
            .select("exp_group", "user_id", "day").distinct())
    catalogue = arms.select("experiment_id", "exp_group", "start_date", "end_date").distinct()
    members = (_during_experiments(days, catalogue, max_broadcast_arms)
               .select("experiment_id", "exp_group", "user_id").distinct())
    mixed = (members.groupBy("experiment_id", "user_id").agg(F.count("*").alias("groups"))
             .groupBy("experiment_id").agg(F.count_if(F.col("groups") > 1).alias("mixed_users")))
    n = F.col("n").cast("decimal(19,0)")
    sizes = (members.groupBy("experiment_id", "exp_group").agg(F.count("*").alias("n"))
             .groupBy("experiment_id").agg(F.sum("n").alias("users"), F.sum(n * n).alias("squares")))
    groups = catalogue.groupBy("experiment_id").agg(F.count_distinct("exp_group").alias("arms"))
    users = F.col("users").cast("decimal(19,0)")
    excess = F.col("arms").cast("decimal(9,0)") * F.col("squares") - users * users
    statistic = F.when(F.col("arms") > 1, ratio(excess, "users"))
    zero = F.lit(0).cast("long")
    return (groups.join(sizes, "experiment_id", "left").join(mixed, "experiment_id", "left")
            .withColumn("statistic", statistic)
            .select("experiment_id", "arms", F.coalesce("users", zero).alias("users"),
                    F.coalesce("mixed_users", zero).alias("mixed_users"), "statistic",
                    chi_square_upper_p("statistic", F.col("arms") - 1).alias("p_value")))


def experiment_catalog_report(feed: DataFrame, arms: DataFrame, max_broadcast_arms: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """For every experiment in the catalogue: units and pooled CTR per arm and a Welch test
    of per-user CTR, arm a (control or a) minus arm b (treatment or b).

    The feed is first reduced to counts per group, user and day, so that overlapping
    experiments multiply those and not the events.
    """
    side = F.when(F.col("arm").isin("control", "a"), F.lit("a")).when(F.col("arm").isin("treatment", "b"), F.lit("b"))
    catalogue = arms.select("experiment_id", "experiment_name", "exp_group", "start_date", "end_date",
                            side.alias("side"))
    bounds = arms.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
    if bounds["lo"] is None:
        return feed.sparkSession.createDataFrame(
            [], "experiment_id bigint, experiment_name string, users_a bigint, users_b bigint, ctr_a double, "
                "ctr_b double, statistic double, df double, p_value double")
    rows = counted_feed(feed, bounds["lo"], bounds["hi"], columns=["exp_group"]).where(F.col("exp_group").isNotNull())
    daily = (rows.groupBy("exp_group", "user_id", "day")
             .agg(F.count_if(F.col("action") == "view").alias("views"),
                  F.count_if(F.col("action") == "like").alias("likes")))
    joined = _during_experiments(daily, catalogue, max_broadcast_arms)
    units = (joined.groupBy("experiment_id", "experiment_name", "side", "exp_group", "user_id")
             .agg(F.sum("views").cast("long").alias("views"), F.sum("likes").cast("long").alias("likes"))
             .withColumn("ctr", ratio("likes", "views")))
    keys = ["experiment_id", "experiment_name"]
    pooled = units.groupBy(*keys).agg(
        F.count_if(F.col("side") == "a").cast("long").alias("users_a"),
        F.count_if(F.col("side") == "b").cast("long").alias("users_b"),
        ratio(F.sum(F.when(F.col("side") == "a", F.col("likes"))),
              F.sum(F.when(F.col("side") == "a", F.col("views")))).alias("ctr_a"),
        ratio(F.sum(F.when(F.col("side") == "b", F.col("likes"))),
              F.sum(F.when(F.col("side") == "b", F.col("views")))).alias("ctr_b"))
    test = welch_t_test(units, "a", "b", "ctr", "side", by=keys)
    return (pooled.join(test, keys)
            .select("experiment_id", "experiment_name", "users_a", "users_b", "ctr_a", "ctr_b",
                    "statistic", "df", "p_value"))


def history_adjusted_test(feed: DataFrame, arms: DataFrame, max_broadcast_arms: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Welch's test of linearized likes for every experiment, after taking out what users did before it.

    A user's linearized likes are those above what their views would give at the CTR of arm a. The same measure over equally many
    days before the experiment predicts a part of them, with one slope for both arms; the test is on
    the rest. Its effect is arm b minus arm a, and ``variance_left`` is the share of the variance that
    remains: at 0.5, half the users give the same certainty. Undefined values are NULL.
    """
    side = F.when(F.col("arm").isin("control", "a"), F.lit("a")).when(F.col("arm").isin("treatment", "b"), F.lit("b"))
    catalogue = arms.select("experiment_id", "exp_group", "start_date", "end_date", side.alias("side")).where("side is not null")
    length = F.datediff("end_date", "start_date") + 1
    catalogue = catalogue.withColumn("before", F.date_sub("start_date", length))
    ids = arms.select("experiment_id").distinct()
    bounds = catalogue.agg(F.min("before").alias("lo"), F.max("end_date").alias("hi")).first()
    rows = counted_feed(feed, bounds["lo"] or "1970-01-01", bounds["hi"] or "1970-01-01", columns=["exp_group"])
    daily = materialize(rows.groupBy("exp_group", "user_id", "day").agg(
        *[F.count_if(F.col("action") == a).alias(f"{a}s") for a in ("view", "like")]))
    during = _during_experiments(daily, catalogue, max_broadcast_arms)
    keys = ["experiment_id", "side", "exp_group", "user_id", "before", "start_date"]
    units = during.groupBy(*keys).agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"))
    days = daily.groupBy("user_id", "day").agg(F.sum("views").alias("past_views"), F.sum("likes").alias("past_likes"))
    earlier = (units.select("experiment_id", "side", "exp_group", "user_id", "before", "start_date").join(days, "user_id")
               .where((F.col("day") >= F.col("before")) & (F.col("day") < F.col("start_date")))
               .groupBy("experiment_id", "side", "exp_group", "user_id").agg(F.sum("past_views").alias("past_views"), F.sum("past_likes").alias("past_likes")))
    units = materialize(units.join(earlier, ["experiment_id", "side", "exp_group", "user_id"], "left")
                        .fillna(0, ["past_views", "past_likes"]))
    rate = units.where("side = 'a'").groupBy("experiment_id").agg(ratio(F.sum("likes"), F.sum("views")).alias("rate"))
    xy = units.join(rate, "experiment_id").select(
        "experiment_id", "side", (F.col("likes") - F.col("rate") * F.col("views")).alias("y"),
        (F.col("past_likes") - F.col("rate") * F.col("past_views")).alias("x"))
    varies = F.max("x") > F.min("x")
    fit = xy.groupBy("experiment_id").agg(
        F.when(varies, F.covar_samp("x", "y") / F.var_samp("x")).otherwise(F.lit(0.0)).alias("theta"), F.avg("x").alias("mean_x"))
    adjusted = xy.join(fit, "experiment_id").withColumn("z", F.col("y") - F.col("theta") * (F.col("x") - F.col("mean_x")))

    def of(side: str, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    moments = adjusted.groupBy("experiment_id", "theta").agg(
        *[f(of(s, "z")).alias(f"{name}_{s}") for s in "ab" for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))],
        F.try_divide(F.var_samp("z"), F.var_samp("y")).alias("variance_left"))
    users = units.groupBy("experiment_id").agg(*[F.count_if(F.col("side") == s).alias(f"users_{s}") for s in "ab"])
    t, df = welch_t("n_b", "mean_b", "var_b", "n_a", "mean_a", "var_a")
    tested = moments.select("experiment_id", "theta", (F.col("mean_b") - F.col("mean_a")).alias("effect"), t.alias("statistic"),
                            df.alias("df"), "variance_left")
    return ids.join(users, "experiment_id", "left").join(tested, "experiment_id", "left").select(
        "experiment_id", *[F.coalesce(f"users_{s}", F.lit(0)).cast("long").alias(f"users_{s}") for s in "ab"], "theta", "effect", "statistic",
        student_two_sided_p("statistic", "df").alias("p_value"), "variance_left")
