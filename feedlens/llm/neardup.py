"""Near duplicates: groups of documents connected by pairs with nearly the same word shingles.

1. Each text becomes a set of shingles and its sketches; documents with equal sets are one node.
2. Nodes that share the SetSketch registers of a band meet in a cell. There, pairs that the
   sketches rule out go, and of the others a spanning forest is kept, so that a cell of n nodes
   gives about n links however dense it is. Cells are bounded: a larger bucket is dealt out in
   blocks, and each pair of blocks is a cell.
3. Each link is confirmed on the full sets, and connected nodes get the smallest document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedlens.llm import sketches
from feedlens.llm.components import connected_components
from feedlens.llm.shingles import shingle_set
from feedlens.llm.storage import saved, whole_rows

BLOCK = 1024  # nodes of a large bucket that are compared with as many others at a time
SIMILARITY_MARGIN = 0.13  # four standard errors of an estimate from the registers
BROADCAST_ROWS = 2_000_000
SIGNATURES = "doc_id long, n_shingles long, node binary, bands array<long>, registers binary, parity binary"


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: the size and a digest of its set of shingles (``node``), and its sketches."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingle_set(text.as_py())
                if len(hashes):
                    registers = sketches.registers(hashes)
                    rows.append((len(hashes), _digest(hashes),
                                 sketches.band_keys(registers), registers.tobytes(), sketches.parity(hashes).tobytes()))
                else:
                    rows.append((0, None, None, None, None))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds))],
                ["doc_id", "n_shingles", "node", "bands", "registers", "parity"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sign, SIGNATURES)


def _digest(hashes: np.ndarray) -> bytes | None:
    return blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def _cells(nodes: DataFrame) -> DataFrame:
    """Rows of nodes to compare: all of a ``cell`` with ``side`` 0, else side 1 with side 2."""
    keyed = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    sizes = keyed.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = keyed.join(sizes, ["band", "key"])
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (shared.withColumn("blocks", F.when(F.col("n") <= 2 * BLOCK, 1).otherwise(blocks))
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    side = F.when(low == high, 0).when(F.col("block") == low, 1).otherwise(2)
    return placed.select("node", F.xxhash64("band", "key", low, high).alias("cell"), side.alias("side"))


def _possible_links(similarity: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the cells of a task; its rows come sorted by cell, and a cell may span batches."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        first = batch["cell"][0].as_py() if len(held) == 1 else held[0]["cell"][0].as_py()
        if batch["cell"][-1].as_py() != first:
            table = pa.concat_tables(held)
            cells = table["cell"].to_numpy()
            cut = int(np.flatnonzero(cells != cells[-1])[-1]) + 1
            yield _links(table.slice(0, cut), similarity)
            held = [table.slice(cut)]
    if held:
        yield _links(pa.concat_tables(held), similarity)


def _fixed(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


class _Parity:
    """Parity sketches of rows, compared at the length of the shorter one of a pair."""

    AT_ONCE = 1 << 25  # bytes

    def __init__(self, column: pa.ChunkedArray):
        each = [np.frombuffer(v, np.uint8) for v in column.to_pylist()]
        self.lengths = np.array([len(s) for s in each], np.int64)
        self.tables = {}
        for n in np.unique(self.lengths).tolist():
            rows = np.flatnonzero(self.lengths >= n)
            place = np.zeros(len(each), np.int64)
            place[rows] = np.arange(len(rows))
            self.tables[n] = place, np.stack([sketches.folded(each[i], n) for i in rows]).view(np.uint64)

    def compared(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair the number of bits that differ, and of all bits."""
        lengths, differing = np.minimum(self.lengths[a], self.lengths[b]), np.zeros(len(a), np.int64)
        for n, (place, table) in self.tables.items():
            pairs = np.flatnonzero(lengths == n)
            for start in range(0, len(pairs), self.AT_ONCE // n):
                part = pairs[start : start + self.AT_ONCE // n]
                differing[part] = np.bitwise_count(table[place[a[part]]] ^ table[place[b[part]]]).sum(1, dtype=np.int64)
        return differing, 8 * lengths


def _links(rows: pa.Table, similarity: float) -> pa.RecordBatch:
    """Pairs that may be similar enough, thinned to what keeps their nodes connected.

    Pairs go through in steps: each row with the next one of its cell, then with the one after.
    """
    cells, sides, sizes = (rows[c].to_numpy() for c in ("cell", "side", "n_shingles"))
    parity, registers = _Parity(rows["parity"]), _fixed(rows["registers"], np.uint8)
    ends = np.searchsorted(cells, cells, "right")
    left = np.arange(len(cells))
    found = []
    for step in range(1, len(cells)):
        left = left[left + step < ends[left]]
        if not len(left):
            break
        right = left + step
        total, least = sizes[left] + sizes[right], np.minimum(sizes[left], sizes[right])
        # Similar sets differ in few elements, and in at least as many as their parity bits do.
        allowed = np.floor(total * (1 - similarity) / (1 + similarity) + 1e-9)
        ok = ((sides[left] == 0) | (sides[left] != sides[right])) & (least >= similarity * (total - least) - 1e-9)
        a, b, allowed = left[ok], right[ok], allowed[ok]
        differing, bits = parity.compared(a, b)
        ok = differing <= allowed
        a, b, allowed, differing, bits = a[ok], b[ok], allowed[ok], differing[ok], bits[ok]
        ok = sketches.may_reach(similarity - SIMILARITY_MARGIN, registers[a], registers[b], sizes[a], sizes[b])
        found.append(np.stack([a, b, allowed.astype(np.int64), differing, bits], 1)[ok])
    pairs = np.concatenate(found) if found else np.empty((0, 5), np.int64)
    kept = _forest(*pairs.T, len(cells)) if len(pairs) else np.empty((0, 2), np.int64)
    nodes = rows["node"].combine_chunks()
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(kept[:, i])) for i in (0, 1)], ["a", "b"])


def _forest(a: np.ndarray, b: np.ndarray, allowed: np.ndarray, differing: np.ndarray, bits: np.ndarray, n: int) -> np.ndarray:
    """Links that connect what all pairs connect.

    A pair counts as certain if its sketches differ in clearly fewer bits (four standard
    deviations) than those of sets with the largest difference allowed. However full the sketches
    are, a pair with a larger one hardly ever does. Certain pairs are kept if they join two trees,
    the closest first; uncertain ones unless certain ones join their ends.
    """
    mean, deviation = sketches.expected_parity(allowed, bits)
    certain = differing + 2 + 4 * deviation <= mean
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    sure = np.flatnonzero(certain)
    for i in sure[np.argsort(differing[sure] / mean[sure], kind="stable")].tolist():
        x, y = root(int(a[i])), root(int(b[i]))
        if x != y:
            parent[y] = x
            kept.append(i)
    kept += [i for i in np.flatnonzero(~certain).tolist() if root(int(a[i])) != root(int(b[i]))]
    return np.stack([a[kept], b[kept]], 1)


def _sized(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting if it has few rows; Spark joins a larger one by shuffling."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _confirmed(links: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The links whose full sets have at least ``percent`` of their union in common."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = saved(nodes.join(ends, "node").select("node", "doc_id", "n_shingles"), "linked")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch["text"]]
            digests = [_digest(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["node", "hashes"])

    texts = docs.select("doc_id", "text").join(_sized(wanted.select("doc_id").distinct()), "doc_id")
    sets = saved(texts.select("text").mapInArrow(hashed, "node binary, hashes array<long>")
                 .join(_sized(wanted.select("node")), "node", "left_semi").dropDuplicates(["node"]), "shingles")
    both = (links.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    signed = saved(signatures(docs), "signatures")
    nodes = saved(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "registers", "parity"))), "nodes")
    rows = (_cells(nodes).join(nodes.select("node", "n_shingles", "registers", "parity"), "node")
            .repartition("cell").sortWithinPartitions("cell", "node"))
    links = saved(rows.mapInArrow(partial(_possible_links, percent / 100), "a binary, b binary")
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    groups = connected_components(saved(_confirmed(links, nodes, docs, percent), "confirmed"))
    named = groups.join(nodes.select("node", "doc_id"), "node")
    ids = named.join(named.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("node", "component_id")
    of_node = saved(nodes.select("node", "doc_id").join(ids, "node", "left")
                    .select("node", F.coalesce("component_id", "doc_id").alias("component_id")), "groups")
    return (signed.select("doc_id", "n_shingles", "node").join(of_node, "node", "left")
            .select("doc_id", "n_shingles", "node", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Returns ``doc_id``, ``n_shingles`` (distinct), ``component_id`` (the smallest id that links
    lead to) and ``kept`` (whether it is the document's own). Two documents are linked if at least
    ``percent`` of the union of their sets is common. Null texts and texts without a word are
    linked with nothing. Rows that repeat an id are compared by their texts like any others.
    """
    return _grouped(docs, percent).drop("node")


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Of rows that repeat both id and shingles, one stays. Texts without a word all stay. Other
    columns keep their values, whatever their names.
    """
    docs = whole_rows(docs, "doc_id", "text")
    found = saved(_grouped(docs, percent), "groups")
    repeated = saved(found.where("node is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated")
    gone = found.where(~F.col("kept")).select("doc_id").unionByName(repeated).distinct()
    gone = _sized(saved(gone.select(F.col("doc_id").alias("_gone")), "gone"))
    once = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone"]), "left_anti")
    node = F.pandas_udf(lambda texts: pd.Series([_digest(shingle_set(t)) for t in texts], dtype="object"), BinaryType())
    # Rows of an id that occurs more than once are told apart by their texts.
    ids = _sized(repeated.select(F.col("doc_id").alias("_id")))
    again = docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]), "left_semi").withColumn("_node", node("text"))
    kept = found.where("kept and node is not null").select(F.col("doc_id").alias("_id"), F.col("node").alias("_node")).distinct()
    one_each = (again.join(kept, again["doc_id"].eqNullSafe(kept["_id"]) & (again["_node"] == kept["_node"]), "left_semi")
                .dropDuplicates(["doc_id", "_node"]))
    return once.select("_row.*").unionByName(one_each.unionByName(again.where("_node is null")).select("_row.*"))
