"""Importance resampling: draw the documents of a corpus that resemble a target text collection.

Features are words and pairs of neighbouring words, hashed into buckets. A bucket's gain is the log of how
much likelier it is in the target than in the corpus; a document's weight is the mean gain of
its features. Weights plus fixed random noise (Gumbel) rank the documents, so the highest ones are a
sample without replacement by weight.

Features are interned in an open-addressed table in NumPy: its slots hold each different one once,
with its bucket and count, so a feature is put into a bucket once per batch however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm import wordruns
from feedlens.llm.storage import saved

BUCKETS = 10_000
LONGEST_RUN = 2


@dataclass(frozen=True)
class Interned:
    """Different byte strings in the slots of a table, and the slot of each occurrence."""

    slot: np.ndarray
    used: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def intern(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: int = BUCKETS) -> Interned:
    """Find or make a slot for each slice of ``data``.

    A slice looks at the slot that its hash names and at those after it until it finds an empty one or one
    that holds the same bytes. All slices take these steps together.
    """
    keys = wordruns.xxh64(data, starts, lengths)
    size = 1 << max(4, (2 * len(keys) - 1).bit_length())
    owner = np.full(size, -1, np.int64)
    slot = (keys & np.uint64(size - 1)).astype(np.int64)
    open_rows = np.arange(len(keys))
    while len(open_rows):
        at = slot[open_rows]
        free = owner[at] < 0
        owner[at[free]] = open_rows[free]
        held = owner[at]
        same = (keys[held] == keys[open_rows]) & (lengths[held] == lengths[open_rows])
        rows = np.flatnonzero(same)
        same[rows] = wordruns.same_bytes(data, starts[held[rows]], data, starts[open_rows[rows]], lengths[open_rows[rows]])
        open_rows = open_rows[~same]
        slot[open_rows] = (slot[open_rows] + 1) & (size - 1)
    used = np.flatnonzero(owner >= 0)
    bucket = np.zeros(size, np.int64)
    bucket[used] = wordruns.crc32(data, starts[owner[used]], lengths[owner[used]]) % buckets
    return Interned(slot, used, bucket, np.bincount(slot, minlength=size))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. The driver receives ``buckets`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in wordruns.chunks(batch["text"]):
                found = wordruns.words(texts, wordruns.NOT_ALPHANUMERIC)
                for starts, lengths, _ in found.runs(1, LONGEST_RUN):
                    table = intern(found.data, starts, lengths, buckets)
                    np.add.at(total, table.bucket[table.used], table.count[table.used])
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target and in the corpus, rounded down.

    Each count is raised by one, so that no share is zero.
    """
    ours, theirs = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.floor(1000 * np.log((target + 1.0) * ours / ((corpus + 1.0) * theirs))).astype(np.int64)


def weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain of the features, rounded down) of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = np.zeros((3, batch.num_rows), np.int64)
            for first, texts in wordruns.chunks(batch["text"]):
                found = wordruns.words(texts, wordruns.NOT_ALPHANUMERIC)
                n_words[first : first + len(texts)] = found.per_text
                for starts, lengths, text in found.runs(1, LONGEST_RUN):
                    table = intern(found.data, starts, lengths, len(shared.value))
                    np.add.at(n_features, first + text, 1)
                    np.add.at(total, first + text, shared.value[table.bucket][table.slot])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))],
                ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to ``target``.

    Both tables have ``text``. Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score``
    (weight plus noise that follows from ``seed`` and the id) and ``rank`` from 1, null if not drawn.
    Equal scores go by id. Words are runs of letters and digits, with A to Z in lower case; a null text
    has none, and weight 0. Rows that repeat an id are ranked each; their noise is the same. With an empty
    target, the rarest features gain most. Other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))
    rows = saved(weighed(docs, gains).withColumn("score", F.col("weight") + noise), "weights")
    # Scores are whole numbers in a narrow range, so counts per score tell where each one's ranks begin.
    enough = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    counts = rows.where(enough).groupBy("score").agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = F.sum("n").over(Window.partitionBy())
    starts = counts.select("score", above.alias("above"), F.floor(everything * percent / 100).alias("most"))
    ranked = (rows.where(enough).join(F.broadcast(starts), "score")
              .withColumn("rank", F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))))
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= F.col("most"), F.col("rank")).cast("long").alias("rank"))
            .unionByName(rows.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank"))))
