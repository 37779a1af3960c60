"""Ranked lexical search: the documents that score highest for each query text, exactly.

A document's score is an inner product: its weights of the query's terms by their rarity. Only terms that
a query has count, so each document is first reduced to its counts of those. Tasks then put
their documents into ball trees. A node has a centroid, the distance of its farthest document, and
how far documents exceed the centroid along each term. Both bound the score of any document below
it, and a query visits nodes in order of their bounds until none can reach its k-th best score.
Bounds are rounded up, and scores are whole numbers, so nothing is lost.

Queries are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm import wordruns
from feedlens.llm.storage import saved

BLOCK_BYTES = 1 << 24  # of queries whose terms one scan of the documents looks for
QUERIES_AT_ONCE = 256
TREE_BYTES, TREE_DOCUMENTS = 1 << 26, 1 << 14  # the largest tree of a task
LEAF = 8
ROUNDING = 1 + 1e-9
NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Terms:
    """Different terms in one buffer, in order of their hashes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    @staticmethod
    def of(texts: list[bytes]) -> tuple[Terms, list[np.ndarray]]:
        """All terms of ``texts``, and the numbers of those in each text."""
        found = wordruns.words(texts, wordruns.NOT_ALPHANUMERIC)
        lengths = found.ends - found.starts
        slices = [found.data[a : a + n].tobytes() for a, n in zip(found.starts, lengths)]
        hashes = wordruns.xxh64(found.data, found.starts, lengths)
        first: dict[tuple[int, bytes], int] = {}
        for i, key in enumerate(zip(hashes.tolist(), slices)):
            first.setdefault(key, i)
        ordered = sorted(first)
        number = {key: i for i, key in enumerate(ordered)}
        numbers = np.array([number[key] for key in zip(hashes.tolist(), slices)], np.int64)
        rows = np.array([first[key] for key in ordered], np.int64)
        bounds = np.concatenate([[0], np.cumsum(found.per_text)])
        return (Terms(found.data, found.starts[rows], lengths[rows], hashes[rows]),
                [np.unique(numbers[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The number of each slice of ``data``, or -1."""
        hashes, out = wordruns.xxh64(data, starts, lengths), np.full(len(starts), -1, np.int64)
        at = np.searchsorted(self.hashes, hashes)
        rows = np.arange(len(at))
        while len(rows):  # terms of equal hashes stand side by side
            rows = rows[at[rows] < len(self.hashes)]
            rows = rows[self.hashes[at[rows]] == hashes[rows]]
            same = self.lengths[at[rows]] == lengths[rows]
            some = rows[same]
            same[same] = wordruns.same_bytes(data, starts[some], self.data, self.starts[at[some]], lengths[some])
            out[rows[same]] = at[rows[same]]
            rows = rows[~same]
            at[rows] += 1
        return out


def term_counts(docs: DataFrame, terms: Terms) -> DataFrame:
    """``doc_id``, ``n`` (terms of the whole text) and the ``terms`` found in it with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            n, found_terms = np.zeros((2, batch.num_rows), np.int64)
            parts = [np.empty((2, 0), np.int64)]
            for first, texts in wordruns.chunks(batch["text"]):
                found = wordruns.words(texts, wordruns.NOT_ALPHANUMERIC)
                n[first : first + len(texts)] = found.per_text
                number = known.find(found.data, found.starts, found.ends - found.starts)
                pairs, times = np.unique(found.text[number >= 0] * len(known.hashes) + number[number >= 0], return_counts=True)
                text, number = np.divmod(pairs, max(1, len(known.hashes)))
                found_terms[first : first + len(texts)] = np.bincount(text, minlength=len(texts))
                parts.append(np.stack([number, times]))
            offsets = pa.array(np.concatenate([[0], np.cumsum(found_terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in np.concatenate(parts, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>")


class BallTree:
    """Documents (rows of ``vectors``, whole numbers from 0) in halves of halves, down to LEAF each."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.ranges: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        self._balls: list[tuple[np.ndarray, np.ndarray, float]] = []
        self._split(vectors, 0, len(vectors))
        self.vectors = vectors[self.order]
        self.centroids, self.above = (np.stack([ball[i] for ball in self._balls]) for i in (0, 1))
        self.radii = np.array([ball[2] for ball in self._balls])

    def _split(self, vectors: np.ndarray, a: int, b: int) -> int:
        node, rows = len(self.ranges), vectors[self.order[a:b]]
        self.ranges.append((a, b))
        self.children.append(None)
        centroid = rows.mean(0)
        squares = np.einsum("ij,ij->i", rows, rows)

        def distances(point: np.ndarray) -> np.ndarray:
            return squares - 2 * (rows @ point) + point @ point

        apart = distances(centroid)
        # The squares leave an error of the size of their last digits.
        radius = math.sqrt(max(apart.max(), 0) + 1e-9 * squares.max())
        self._balls.append((centroid, rows.max(0) - centroid, radius))
        if b - a > LEAF:
            far = rows[apart.argmax()]
            other = rows[distances(far).argmax()]
            middle = (b - a) // 2
            self.order[a:b] = self.order[a:b][np.argpartition(rows @ (far - other), middle)]
            self.children[node] = self._split(vectors, a, a + middle), self._split(vectors, a + middle, b)
        return node

    def bounds(self, weights: np.ndarray) -> np.ndarray:
        """For each column of ``weights`` (a query) and each node, what no document below it exceeds."""
        reach = np.minimum(np.outer(self.radii, np.sqrt((weights**2).sum(0))), self.above @ weights)
        return ((self.centroids @ weights + reach) * ROUNDING + 1).T

    def search(self, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray,
               best: list[tuple[int, int]], k: int) -> None:
        """Put the documents that belong to a query's ``k`` best into the heap ``best`` of (score, -id)."""
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if len(best) == k and -bound < best[0][0]:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            a, b = self.ranges[node]
            for score, at in zip((self.vectors[a:b, terms] @ weights).tolist(), self.order[a:b].tolist()):
                entry = int(score), -int(ids[at])
                if score > 0 and len(best) < k:
                    heapq.heappush(best, entry)
                elif score > 0 and entry > best[0]:
                    heapq.heapreplace(best, entry)


@dataclass(frozen=True)
class Queries:
    """Queries by the numbers of their terms, and what all documents together say about these."""

    terms: list[np.ndarray]
    weights: np.ndarray
    n_documents: int
    n_terms: int

    def vectors(self, rows: pa.Table, wanted: np.ndarray) -> np.ndarray:
        """The documents' weights of the ``wanted`` terms."""
        column = np.full(len(self.weights), -1, np.int64)
        column[wanted] = np.arange(len(wanted))
        # Longer texts need a term more often for the same weight.
        length = np.array([10 + 90 * n * self.n_documents // self.n_terms for n in rows["n"].to_pylist()], np.int64)
        terms, counts = (rows[c].combine_chunks() for c in ("terms", "counts"))
        doc = np.repeat(np.arange(len(rows)), np.diff(terms.offsets.to_numpy()))
        at, times = column[terms.flatten().to_numpy()], counts.flatten().to_numpy().astype(np.int64)
        out = np.zeros((len(rows), len(wanted)))
        known = at >= 0
        out[doc[known], at[known]] = ((1_000_000_000 * times) // (1000 * times + 8 * length[doc]))[known]
        return out

    def search(self, batches: Iterator[pa.RecordBatch], k: int) -> list[list[tuple[int, int]]]:
        """The ``k`` best documents of a task for each query, as heaps of (score, -id)."""
        best: list[list[tuple[int, int]]] = [[] for _ in self.terms]
        groups = [range(i, min(i + QUERIES_AT_ONCE, len(best))) for i in range(0, len(best), QUERIES_AT_ONCE)]
        wanted = [np.unique(np.concatenate([self.terms[q] for q in group])) for group in groups]
        most = max(1, min(TREE_DOCUMENTS, TREE_BYTES // (8 * max([1, *map(len, wanted)]))))
        for rows in _tables(batches, most):
            ids = rows["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy()
            for group, terms in zip(groups, wanted):
                tree = BallTree(self.vectors(rows, terms))
                asked = np.zeros((len(terms), len(group)))
                for i, q in enumerate(group):
                    asked[np.searchsorted(terms, self.terms[q]), i] = self.weights[self.terms[q]]
                for i, (q, bounds) in enumerate(zip(group, tree.bounds(asked))):
                    at = np.searchsorted(terms, self.terms[q])
                    tree.search(bounds, at, asked[at, i], ids, best[q], k)
        return best


def _tables(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The rows in tables of ``most``; the last one has the rest."""
    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, most - size))
            size += held[-1].num_rows
            batch = batch.slice(held[-1].num_rows)
            if size == most:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _block_search(docs: DataFrame, item_ids: list[int], texts: list[str], k: int) -> DataFrame:
    terms, of_item = Terms.of([t.encode() for t in texts])
    counts = saved(term_counts(docs, terms), "term-counts")
    total = counts.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    holding = np.zeros(len(terms.hashes), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        holding[row.term] = row.n
    rarity = [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in holding.tolist()]
    queries = docs.sparkSession.sparkContext.broadcast(
        Queries(of_item, np.array(rarity, np.float64), total.documents, total.terms or 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(item, -doc_id if -doc_id != NO_ID else None, score)
                 for item, best in zip(item_ids, queries.value.search(batches, k)) for score, doc_id in best]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 3)],
                                         ["item_id", "doc_id", "score"])

    return counts.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for the text of each item.

    A document's score sums, over the item's different terms, the term's rarity times a weight that grows with its
    count in the document and falls with the document's length. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores go by id, a null id last. Terms are runs of letters and
    digits, A to Z in lower case. Null texts have none. Rows of ``items`` that repeat an id are one item
    with the terms of all; rows with a null id or no term find nothing. Rows of ``docs`` that repeat an id
    each take a rank. Empty tables give an empty result. Other columns are not read.
    """
    asked = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        rows = (asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).groupBy("item_id")
                .agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text")).orderBy("item_id").collect())
        part = _block_search(docs, [r.item_id for r in rows], [r.text for r in rows], k)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
