"""Documents as pieces of token ids that fit a sequence of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from feedlens.llm.tokens import encoder

END_ID = 2
PIECES = StructType([
    StructField("doc_id", LongType()),
    StructField("piece", IntegerType()),
    StructField("start", LongType()),
    StructField("length", LongType()),
    StructField("ids", BinaryType()),
])


def cut_points(n: int, capacity: int) -> list[int]:
    """Bounds of the pieces of ``n`` ids: one piece if they fit, else full ones after a shorter first."""
    return [0, *range((n - 1) % capacity + 1, n + 1, capacity)]


def token_pieces(docs: DataFrame, path: str, capacity: int = 1024, end_id: int = END_ID, more: tuple[str, ...] = ()) -> DataFrame:
    """The ids of every whole text, then ``end_id``, in pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit) and the document's columns that ``more`` names. Only documents longer than
    ``capacity`` are cut, and the pieces joined in order give their ids back. Null and empty
    texts give ``end_id`` alone; repeated rows each give their own pieces.
    """

    schema = StructType([*PIECES, *(docs.schema[name] for name in more)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        # A few documents at a time, since their ids take more memory than the texts.
        for part in (batch.slice(i, 512) for batch in batches for i in range(0, batch.num_rows, 512)):
            rows, source = [], []
            for row, (doc_id, text) in enumerate(zip(*(c.to_pylist() for c in part.columns[:2]))):
                ids = np.append(encode(text) if text else np.empty(0, np.uint32), np.uint32(end_id))
                at = cut_points(len(ids), capacity)
                rows += [(doc_id, k, a, b - a, ids[a:b].astype("<u4").tobytes())
                         for k, (a, b) in enumerate(zip(at, at[1:]))]
                source += [row] * (len(at) - 1)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))]
                    + [column.take(pa.array(source)) for column in part.columns[2:]],
                    schema.names)

    return docs.select("doc_id", "text", *more).mapInArrow(cut, schema)
