"""Packed token-id matrices for training: fixed-width rows of ids with their segment bounds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from feedlens.llm.pieces import token_pieces

MATRIX_ROWS = ("row_id long, ids binary, n_tokens int, cumulative_lengths array<int>, position_resets array<int>, "
               "doc_ids array<long>, pieces array<int>")
WINDOW_IDS = 1 << 22  # ids that a task packs at a time


class CapacityTree:
    """Open rows by spare room, in a segment tree over the rooms 0 to ``capacity``.

    Each node counts the open rows below it, so the least room that fits a length is found by
    one walk up and one down the tree.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of the tightest row with room for ``length``, if any."""
        node = length + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.size
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit_rows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items of each row, by best-fit-decreasing; items keep their order of packing."""
    tree, rows = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = tree.take(lengths[item]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if room > lengths[item]:
            tree.put(room - lengths[item], row)
    return rows


def packed_matrices(docs: DataFrame, path: str, capacity: int = 1024, pad_id: int = 0) -> DataFrame:
    """The whole corpus as rows of ``capacity`` ids, each holding one or more segments.

    ``ids`` is a row of the matrix: little-endian unsigned 32-bit ids, filled up with ``pad_id``
    after ``n_tokens``. Segment k covers ``cumulative_lengths`` k to k + 1 and is piece
    ``pieces[k]`` of document ``doc_ids[k]``; positions restart at ``position_resets``. Texts
    longer than a row are split, none is cut off, so the segments of a document in order of
    ``pieces`` give its ids back. Null and empty texts give their end id alone. Tasks pack
    windows of their own documents, without a shuffle, and hold half-filled rows over to the
    next window. Repeated rows are each packed; an empty table gives an empty one.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_id = TaskContext.get().partitionId() << 32
        held: list[tuple[int, int, int, bytes]] = []
        n_held, last = 0, False
        while not last:
            batch = next(batches, None)
            last = batch is None
            if not last:
                new = list(zip(*(batch[c].to_pylist() for c in ("doc_id", "piece", "length", "ids"))))
                held += new
                n_held += sum(x[2] for x in new)
            if n_held < WINDOW_IDS and not last:
                continue
            rows, out, kept = best_fit_rows([x[2] for x in held], capacity), [], []
            for row in rows:
                ends = np.cumsum([held[i][2] for i in row]).tolist()
                if not last and ends[-1] < capacity * 0.99 and len(kept) < len(held) // 2:
                    kept += [held[i] for i in row]
                    continue
                ids = b"".join(held[i][3] for i in row) + np.full(capacity - ends[-1], pad_id, "<u4").tobytes()
                out.append((row_id, ids, ends[-1], [0, *ends], [0, *ends[:-1]],
                            [held[i][0] for i in row], [held[i][1] for i in row]))
                row_id += 1
                if len(out) == 2048:
                    yield _rows(out)
                    out = []
            if out:
                yield _rows(out)
            held, n_held = kept, sum(x[2] for x in kept)

    return token_pieces(docs, path, capacity).mapInArrow(pack, MATRIX_ROWS)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    ints = pa.list_(pa.int32())
    kinds = (pa.int64(), pa.binary(), pa.int32(), ints, ints, pa.list_(pa.int64()), ints)
    names = [c.strip().split(" ")[0] for c in MATRIX_ROWS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
