"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in very few bits.

A fingerprint's bits are cut into blocks, two more than the bits that may differ. A close pair
then agrees in at least two blocks, so fingerprints are joined on every pair of blocks and the
distance is checked. Where very many different fingerprints agree in two blocks, their other bits
are cut into blocks in turn, one more than may differ, of which a close pair shares one. So no
bucket has more than BUCKET fingerprints, and no close pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import wordruns
from feedlens.llm.components import connected_components
from feedlens.llm.storage import saved

SHINGLE, SEED = 3, 42
BUCKET = 1024


def _fingerprints(texts: list[bytes]) -> np.ndarray:
    """For each text, the bits that more than half of its shingles' hashes have set."""
    found = wordruns.words(texts, wordruns.WHITE_SPACE)
    set_bits = np.zeros((len(texts), 64), np.int64)

    def count(starts: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> None:
        hashes = wordruns.xxh64(found.data, starts, lengths, SEED)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        firsts = np.flatnonzero(np.diff(text, prepend=-1))
        if len(firsts):
            set_bits[text[firsts]] += np.add.reduceat(bits, firsts, axis=0, dtype=np.int32)

    for starts, lengths, text in found.runs(SHINGLE, SHINGLE):
        count(starts, lengths, text)
    short = np.flatnonzero((found.per_text > 0) & (found.per_text < SHINGLE))
    last = np.cumsum(found.per_text)[short]
    starts = found.starts[last - found.per_text[short]]
    count(starts, found.ends[last - 1] - starts, short)
    shingles = np.maximum(found.per_text - SHINGLE + 1, 1)
    return np.packbits(2 * set_bits > shingles[:, None], axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long) of every text; 0 without a word."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_fingerprints(texts) for _, texts in wordruns.chunks(batch["text"])]
            prints = np.concatenate(parts) if parts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _cut(bits: list[int], parts: int) -> list[list[int]]:
    return [part.tolist() for part in np.array_split(bits, parts)]


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def _bits(mask: int) -> list[int]:
    return [b for b in range(64) if mask >> b & 1]


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """All pairs ``a`` < ``b`` of the different ``fingerprint`` values that differ in 1 to ``distance`` bits."""

    def keyed(rows: DataFrame, masks: Column) -> DataFrame:
        return rows.select("fingerprint", F.explode(masks).alias("mask")).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))

    blocks = _cut(list(range(64)), distance + 2)
    masks = [_mask(a + b) for a, b in combinations(blocks, 2)]
    rows = keyed(prints.select("fingerprint").distinct(), _longs(masks))
    levels = []
    while True:
        rows = saved(rows, "blocks")
        sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        levels.append(rows.join(sizes.where(F.col("n") <= BUCKET), ["mask", "key"]))
        crowded = saved(sizes.where(F.col("n") > BUCKET), "crowded")
        if crowded.isEmpty():
            break
        finer = {m: [m | _mask(part) for part in _cut(_bits(~m), distance + 1)] for m in masks}
        masks = sorted({m for parts in finer.values() for m in parts})
        choice = F.create_map(*(x for m, parts in finer.items() for x in (F.lit(m).cast("long"), _longs(parts))))
        rows = keyed(rows.join(crowded, ["mask", "key"]), F.element_at(choice, F.col("mask"))).distinct()

    def pairs(rows: DataFrame) -> DataFrame:
        a, b = (rows.select("mask", "key", F.col("fingerprint").alias(side)) for side in "ab")
        return a.join(b, ["mask", "key"]).where(
            (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")

    found = pairs(levels[0])
    for rows in levels[1:]:
        found = found.union(pairs(rows))
    return found.distinct()


def similar_fingerprints(docs: DataFrame, distance: int = 2) -> DataFrame:
    """The SimHash of each document and the group that close fingerprints connect it with.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest document id that
    links of at most ``distance`` differing bits lead to. Words end at ASCII white space, A to Z
    count as a to z; a shingle is SHINGLE words, or all of a shorter text. Texts that are null or without a word
    have fingerprint 0 and are linked like others. Rows that repeat an id or a text each give a row;
    an empty table gives an empty one. Other columns are not read.
    """
    prints = saved(fingerprints(docs), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "nodes")
    roots = connected_components(close_pairs(nodes, distance)).withColumnRenamed("node", "fingerprint")
    named = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = saved(named.join(least, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
