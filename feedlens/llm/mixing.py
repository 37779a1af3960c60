"""A training mix of sources by weight schedules that change over the training run.

Each source has a weight at the start and at the end of training and a straight line between.
The integral of that line is its share of all words; its share up to a moment is its demand so
far. A source's documents form a stream in a seeded random order, repeated if the share asks
for more than one pass. Where a document lies in the stream, set against the demand, gives its
position in training.

Random order and cuts are thresholds on a hash of the document id, so what a row contributes
follows from the row and one small table of rules per source, without a global sort.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import saved, whole_rows

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BITS = 12
CURVE_STEPS = 64
# Weight at the start and the end of training of the first, second and third source, repeating:
# the mean weights are 1, 2 and 3, and training moves from the first kind to the third.
SCHEDULE = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedule=SCHEDULE, most: float = 3.0) -> DataFrame:
    """Words to take from each source, given its ``source_size``.

    Sources in order of their code points, null last, use the schedules in turn. The mix has as
    many words as all sources together. No target exceeds ``most`` times its source; what that
    leaves over is shared out by weight among the others. ``sizes`` has a row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(schedule)
    start, end = (F.element_at(F.array(*(F.lit(float(s[i])) for s in schedule)), turn + 1) for i in (0, 1))
    weighed = (sizes.withColumns({"weight_start": start, "weight_end": end})
               .withColumns({"weight": (F.col("weight_start") + F.col("weight_end")) / 2,
                             "cap": most * F.col("source_size")}))
    # Sources reach their cap in order of cap / weight; the level is the words per unit of weight
    # once all before are at their cap, and the right one is the largest that its source can take.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    reached = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    return (weighed.withColumn("level", level).withColumn("level", F.max(reached).over(everywhere))
            .withColumn("target", F.least(F.coalesce("level", F.lit(0.0)) * F.col("weight"), F.col("cap")))
            .drop("cap", "weight", "level"))


def _prefix(rows: DataFrame, needs: DataFrame) -> DataFrame:
    """For each source, the largest hash up to which its rows together stay within ``need``.

    Sums per block of hashes find the block in which the need is met, so that only the rows of
    this block are put in order.
    """
    blocks = rows.groupBy("group", "block").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("group").orderBy("block"))
    met = (blocks.withColumn("before", so_far - F.col("words")).join(needs, "group")
           .where((F.col("before") <= F.col("need")) & (F.col("before") + F.col("words") > F.col("need")))
           .select("group", "block", "before", "need"))
    inside = (rows.join(met, ["group", "block"])
              .withColumn("sum", F.col("before") + F.sum("size").over(Window.partitionBy("group").orderBy("key"))))
    cuts = inside.groupBy("group").agg(
        F.max(F.when(F.col("sum") <= F.col("need"), F.col("key"))).alias("last"),
        F.min("key").alias("first"), F.max("before").alias("before"),
        F.max(F.when(F.col("sum") <= F.col("need"), F.col("sum"))).alias("sum"))
    return cuts.select("group", F.coalesce("last", F.col("first") - 1).alias("upto"),
                       F.coalesce("sum", "before").alias("took"))


def mixing_rules(docs: DataFrame, schedule=SCHEDULE, most: float = 3.0, refinements: int = 3) -> DataFrame:
    """How much every source gives: one row per source.

    A source gives whole passes and then a part of one: the documents up to a hash, then, of the
    ones after it, those small enough for what is still missing, and so on ``refinements`` times. ``curve``
    has the words of its documents before each of CURVE_STEPS equal steps of the hash range, and their sum;
    ``part_curve`` has the same for the documents taken in the last, partial pass.
    """
    rows = saved(_keyed(docs).select("source", "group", "key", "block", "size"), "mixing")
    curve = F.array(*(F.coalesce(F.sum(F.when(_step() < i, F.col("size"))), F.lit(0)) for i in range(CURVE_STEPS + 1)))
    none = F.array_repeat(F.lit(0).cast("long"), CURVE_STEPS + 1)
    sizes = rows.groupBy("group").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"),
                                      curve.alias("curve"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rules = saved(source_targets(sizes, schedule, most).withColumn("passes", passes.cast("long"))
                  .withColumn("need", F.col("target") - F.col("passes") * F.col("source_size"))
                  .withColumns({"above": F.lit(-(1 << 63)), "cuts": F.array().cast("array<struct<above:long,upto:long,size:double>>")}),
                  "mixing-rules")
    for _ in range(refinements):
        open_rows = (rows.join(rules.select("group", "above", "need"), "group")
                     .where((F.col("key") > F.col("above")) & (F.col("size") <= F.col("need")))
                     .drop("above", "need"))
        found = _prefix(open_rows, rules.select("group", "need"))
        everything = open_rows.groupBy("group").agg(F.sum("size").alias("all"))
        upto = F.coalesce("upto", F.lit((1 << 63) - 1))
        rules = saved(
            rules.join(found, "group", "left").join(everything, "group", "left")
            .withColumn("cuts", F.concat("cuts", F.array(F.struct("above", upto.alias("upto"), F.col("need").alias("size")))))
            .withColumns({"above": upto, "need": F.col("need") - F.coalesce("took", "all", F.lit(0))})
            .drop("upto", "took", "all"), "mixing-rules")
    part = rows.join(rules.select("group", "cuts"), "group").where(_in_part()).groupBy("group").agg(curve.alias("part_curve"))
    return saved(rules.join(part, "group", "left").withColumn("part_curve", F.coalesce("part_curve", none)), "mixing-rules")


def _in_part() -> Column:
    """Whether a row is among those that its source gives in its last, partial pass."""
    return F.exists("cuts", lambda c: (F.col("key") > c["above"]) & (F.col("key") <= c["upto"]) & (F.col("size") <= c["size"]))


def _step() -> Column:
    """Which of CURVE_STEPS equal parts of the hash range a row's key lies in."""
    return F.floor((F.col("key") / 2.0**64 + 0.5) * CURVE_STEPS).cast("int")


def _keyed(docs: DataFrame) -> DataFrame:
    key = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    return docs.withColumns({
        "size": n_words(F.col("text")), "key": key, "block": F.shiftright(key, 64 - BLOCK_BITS),
        "group": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))})


def mixed(docs: DataFrame, schedule=SCHEDULE, most: float = 3.0) -> DataFrame:
    """``docs`` with what each row gives to the mix and when.

    Adds ``size`` (words), ``source_size``, ``target``, ``copies`` (0 to ``most``), ``taken``
    (words, repeats counted) and ``positions`` (of each copy, 0 to 1 of the training run),
    replacing columns of these names. A null text has size 0. Rows with equal ids are taken or
    left together. Reruns give the same mix.
    """
    added = ["size", "source_size", "target", "copies", "taken", "positions"]
    kept = [c for c in docs.columns if c not in added]
    rules = mixing_rules(docs, schedule, most).select(
        "group", "source_size", "target", "passes", "cuts", "curve", "part_curve", "weight_start", "weight_end")
    base = docs.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(kept)), "doc_id", "source", "text")
    rows = _keyed(base).join(rules, "group", "left")
    copies = (F.col("passes") + _in_part().cast("long")).cast("int")
    step = F.least(_step(), F.lit(CURVE_STEPS - 1))
    part = (F.col("key") / 2.0**64 + 0.5) * CURVE_STEPS - step
    a, b = F.col("weight_start"), F.col("weight_end")

    def position(k: Column) -> Column:
        # Words of the source's pass before the row, between two points of the curve of this pass.
        curve = F.when(k < F.col("passes"), F.col("curve")).otherwise(F.col("part_curve"))
        before = F.element_at(curve, step + 1) * (1 - part) + F.element_at(curve, step + 2) * part
        met = F.least((k * F.col("source_size") + before) / F.nullif("target", F.lit(0.0)), F.lit(1.0))
        met = F.coalesce(met, F.lit(0.0))
        return met * (a + b) / (a + F.sqrt(a * a + (b * b - a * a) * met))

    positions = F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), position))
    return (rows.withColumn("copies", copies)
            .withColumns({"taken": F.col("size") * F.col("copies"),
                          "positions": F.coalesce(positions, F.array().cast("array<double>"))})
            .select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(kept)), *added))


def training_order(docs: DataFrame, schedule=SCHEDULE, most: float = 3.0, more: tuple[str, ...] = (),
                   untaken: bool = False) -> DataFrame:
    """The documents of the mix in order of training, each as often as the mix takes it.

    Returns the columns of ``docs`` with their values, whatever their names, and ``more``: columns that :func:`mixed` adds,
    ``copy`` (from 0) and ``position``. Documents that no source's share covers are left out or, with ``untaken``,
    come last, without copy and position.
    """
    copies = (F.posexplode_outer if untaken else F.posexplode)("positions")
    order = F.col("position").asc_nulls_last()
    rows = mixed(whole_rows(docs, "doc_id", "source", "text"), schedule, most)
    given = [c for c in more if c not in ("copy", "position")]
    return (rows.select("_row", *given, copies.alias("copy", "position")).repartitionByRange(order, "_row.doc_id")
            .sortWithinPartitions(order, "_row.doc_id").select("_row.*", *more))
