"""Quality rules of plain counts and a likelihood ratio, in DataFrame functions only.

The counts find texts that are short or repeat themselves. The ratio compares a text's words
and pairs of neighbouring words under two multinomials over their hashes, one of trusted documents
and one of the whole corpus: per word or pair, how much likelier is the text among the trusted? Every document below a threshold
goes; nothing is drawn at random. The threshold is what nearly all trusted documents reach when
scored by a multinomial without themselves, so the trusted ones are split in two halves and each
document is scored by the half it is not in.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import saved

SEPARATORS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
BUCKETS = 1 << 16
SMOOTHING = 0.3  # words and pairs of the corpus mixed into the trusted ones, as a share of them
BLOCK = 1 << 15  # rows whose marks fit one bitmap of bitmap_construct_agg
TRUSTED_LOSS = 0.001  # share of trusted documents that the threshold may reject; at least one, which may be mislabelled


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _word_hashes(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(text, SEPARATORS), ""), lambda word: F.xxhash64(word))


def _grams(hashes: Column) -> Column:
    """The bucket of each word and of each pair of neighbouring words, given the hashes of the words."""
    firsts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0)))
    pairs = F.zip_with(firsts, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _half(doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("half"), doc_id), F.lit(2))


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the five counts of each whole text and ``hashes``, one per word.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` the
    words in three-word windows that occur more than once. Null texts count as empty.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", _word_hashes(F.col("text")).alias("hashes"), lines.alias("lines"),
        (F.char_length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
    # Sorted by hash, equal windows are neighbours; the places of those, sorted again, tell how many
    # words they cover.
    windows = hashed.withColumn("windows", F.expr("""
        sort_array(transform(hashes, (h, i) -> struct(xxhash64(h, get(hashes, i + 1), get(hashes, i + 2)) AS hash, i AS place)))"""))
    places = windows.withColumn("places", F.expr("""
        sort_array(transform(
            filter(windows, (w, i) -> w.hash <=> get(windows, i - 1).hash or w.hash <=> get(windows, i + 1).hash),
            w -> w.place))"""))
    return places.select(
        "doc_id", "hashes", F.size("hashes").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(places, (p, i) -> least(3L, coalesce(get(places, i + 1) - p, 3L))),
                            0L, (n, x) -> n + x)""").alias("n_repeat_words"))


def _marked(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``trusted`` of every document, without a shuffle of the texts.

    Only ids and places are joined with the trusted ids. The result goes back to the texts as one bit
    for each row of a file, which is small enough for every executor: 2 MB for 16 million documents.
    A place tells rows apart only in a table as read from Parquet files; any other is saved first.
    """
    try:
        as_read = docs._jdf.queryExecution().logical().children().isEmpty()
        placed = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        as_read = False
    if not as_read:
        return _marked(saved(docs.select("doc_id", "text"), "documents"), trusted)
    placed = placed.select("doc_id", "text", "file", F.expr(f"row div {BLOCK}").alias("block"), (F.col("row") % BLOCK).alias("place"))
    marks = (placed.select("doc_id", "file", "block", "place").join(trusted, "doc_id").groupBy("file", "block")
             .agg(F.bitmap_construct_agg("place").alias("bits"), F.max("place").alias("last"))
             .select("file", "block", F.expr("substring(bits, 1, int(last div 8) + 1)").alias("bits")))
    bits = F.conv(F.hex(F.expr("substring(bits, int(place div 8) + 1, 1)")), 16, 10).cast("long")  # null behind the last mark
    return placed.join(F.broadcast(marks), ["file", "block"], "left").select(
        "doc_id", "text", F.coalesce(F.getbit(bits, (F.col("place") % 8).cast("int")) == 1, F.lit(False)).alias("trusted"))


def _log_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """A constant array with the log-ratio of each bucket of words and pairs for either half of the documents.

    It passes through the driver: BUCKETS pairs of numbers, however large the corpus.
    """
    grams = (_marked(docs, trusted)
             .select("trusted", _half(F.col("doc_id")).alias("half"), _word_hashes(F.col("text")).alias("hashes"))
             .select("trusted", "half", F.explode(_grams(F.col("hashes"))).alias("bucket")))
    counted = grams.groupBy("bucket").agg(
        F.count("*").alias("corpus"), *(F.count(F.when(F.col("trusted") & (F.col("half") == h), 1)).alias(f"other_{1 - h}")
                                        for h in (0, 1)))
    sums = counted.agg(F.sum("corpus").alias("n"), F.sum("other_0").alias("n_0"), F.sum("other_1").alias("n_1"))
    share = F.col("corpus") / F.col("n")

    def ratio(half: int) -> Column:
        n, smooth = F.col(f"n_{half}"), SMOOTHING * F.col(f"n_{half}") + 1
        return F.log((F.col(f"other_{half}") + smooth * share) / (n + smooth) / share)

    pairs = {r["bucket"]: r["pair"] for r in counted.join(F.broadcast(sums)).select(
        "bucket", F.array(ratio(0), ratio(1)).alias("pair")).collect()}
    values = (x for bucket in range(BUCKETS) for x in pairs.get(bucket, (0.0, 0.0)))
    return F.split(F.lit(",".join(f"{x:.6g}" for x in values)), ",").cast("array<double>")


def quality_rules(docs: DataFrame, trusted_ids: DataFrame, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """The counts of every document, its likelihood ratio and whether it is kept.

    Returns ``doc_id``, the five counts, ``log_ratio`` (mean per word and pair, null without words),
    ``base_failed`` (fewer than ``least_words`` words, or more than ``most_repeated`` of them in
    repeated windows) and ``kept``. ``trusted_ids`` has the ``doc_id`` of trusted documents; with
    none, the counts alone decide. Both multinomials count every word and pair, of all trusted documents and of all documents.
    Repeated rows are each counted and judged, alike; an empty table gives an empty one. Other columns are not read.
    """
    trusted = trusted_ids.select("doc_id").distinct()
    ratios = _log_ratios(docs, trusted)
    counted = word_counts(docs).withColumn("half", _half(F.col("doc_id")).cast("int"))
    per_gram = F.transform(_grams(F.col("hashes")), lambda bucket: F.get(ratios, 2 * bucket + F.col("half")))
    total = F.aggregate(per_gram, F.lit(0.0), lambda a, b: a + b)
    scored = saved(counted.select("doc_id", *COUNTS, (total / F.nullif(2 * F.col("n_words") - 1, F.lit(-1))).alias("log_ratio")), "rules")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    known = scored.where(~failed & F.col("log_ratio").isNotNull()).join(trusted, "doc_id").select("log_ratio")
    usual = known.orderBy("log_ratio").limit(max(2, math.ceil(TRUSTED_LOSS * known.count()))).agg(F.max("log_ratio")).scalar()
    return scored.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & F.coalesce(F.col("log_ratio") >= usual, F.lit(True)))
