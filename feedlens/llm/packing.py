"""Hierarchical best-fit packing of pieces into sequences of fixed length.

Each task packs its own items best-fit-decreasing and emits the sequences that are nearly
full. Underfull ones that others may still fill go on as items of the next round, in which an eighth
as many tasks pack what several left over. What a task holds at a time is bounded, whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import saved

MERGE_WAYS = 8  # tasks of a round whose leftovers one task of the next round packs
WINDOW = 200_000  # items that a task packs at a time
ORDERED_WINDOW = 256  # the same in the first round, where sequences follow an order


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each item, and fill of each bin, by best-fit-decreasing.

    Spare room is a whole number up to ``capacity``, so open bins are kept by their room and
    a bit mask names the rooms in use: its lowest bit from the length on is the best fit.
    """
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, fills, bins = 0, [], np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(fills)
            fills.append(0)
        bins[item] = at
        fills[at] += length
        if room > length:
            open_bins[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins, np.array(fills, np.int64)


def _merged(members: pa.ListArray, bins: np.ndarray, n_bins: int) -> pa.ListArray:
    """The members of all items of each bin in one list."""
    starts, ends = members.offsets.to_numpy()[:-1], members.offsets.to_numpy()[1:]
    order = np.argsort(bins, kind="stable")
    sizes = (ends - starts)[order]
    first = np.concatenate([[0], np.cumsum(sizes)])
    rows = np.repeat(starts[order] - first[:-1], sizes) + np.arange(first[-1])
    bounds = first[np.searchsorted(bins[order], np.arange(n_bins + 1))]
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), members.values.take(pa.array(rows)), type=members.type)


def _packed(items: DataFrame, capacity: int, emit_from: int, round_number: int, window: int) -> DataFrame:
    """One round: bins of the items of each task, with a number of their own and a flag for full ones."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = (round_number << 56) + (TaskContext.get().partitionId() << 32)
        held: list[pa.RecordBatch] = []
        for batch in _windows(batches, window):
            table = pa.Table.from_batches([*held, batch]).combine_chunks()
            bins, fills = best_fit(table["fill"].to_numpy(), capacity)
            members = _merged(table["members"].chunk(0), bins, len(fills))
            out = pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(fills)) + number), pa.array(fills), pa.array(fills >= emit_from), members],
                ["sequence_id", "fill", "full", "members"])
            number += len(fills)
            yield out.filter(out["full"])
            rest = out.filter(pa.compute.invert(out["full"]))
            if rest.num_rows > window // 2:  # they don't fit each other: left to the next round
                yield rest
                rest = rest.slice(0, 0)
            held = [pa.RecordBatch.from_arrays([rest["fill"], rest["members"]], schema=batch.schema)]
            last = rest
        if held:
            yield last

    members = items.schema["members"].dataType.simpleString()
    schema = f"sequence_id long, fill long, full boolean, members {members}"
    return items.select("fill", "members").mapInArrow(pack, schema)


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    held, rows = [], 0
    for batch in (b.slice(i, window) for b in batches for i in range(0, b.num_rows, window)):
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= window:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _open(fills: dict[int, int], capacity: int) -> Column:
    """Which underfull sequences a later round may still join, given how many there are of each fill.

    Of sequences over half full no two fit together, so each needs a partner from the others, and
    only as many go on as there are such partners, the roomiest first. Best fit leaves hardly any
    sequence under half full, so what goes on is bounded by the number of tasks.
    """
    small = {fill: n for fill, n in fills.items() if 2 * fill <= capacity}
    partners, upto, share = sum(small.values()), capacity // 2, 1.0
    for fill in sorted(fills.keys() - small.keys()):
        if partners <= 0 or fill + min(small) > capacity:
            break
        upto, share = fill, min(1.0, (2 * partners + 10) / fills[fill])
        partners -= fills[fill]
    chosen = F.pmod(F.xxhash64("sequence_id"), F.lit(1 << 20)) < share * (1 << 20)
    return ~F.col("full") & ((F.col("fill") < upto) | ((F.col("fill") == upto) & chosen))


def pack(items: DataFrame, capacity: int = 1024, waste: float = 0.002, order: str | None = None) -> DataFrame:
    """Place every item in a sequence; ``items`` has ``length`` and any other columns.

    Adds ``sequence_id`` (any unique numbers) and ``offset`` (place in the sequence, without
    gaps from 0). A sequence is done when at most ``waste`` of it is free; the last round
    emits the rest. With ``order``, the name of a column of whole numbers, items close in it share sequences
    and ``sequence_id`` grows with it. Lengths must be 1 to ``capacity``. Repeated items are packed each; an
    empty table gives an empty table.
    """
    emit_from = capacity - int(capacity * waste)
    names = [c for c in items.columns if c not in ("sequence_id", "offset")]
    if order:
        items = saved(items, "pieces")  # finding the ranges of the order reads the items once more
    left = items.select(F.col("length").cast("long").alias("fill"), F.array(F.struct(*names)).alias("members"))
    done, number, tasks = [], 0, left.rdd.getNumPartitions()
    window = ORDERED_WINDOW if order else WINDOW
    while True:
        if order:
            place = F.array_min(F.col(f"members.{order}"))
            left = left.repartitionByRange(tasks, place).sortWithinPartitions(place)
        bins = saved(_packed(left, capacity, emit_from, number, window), "packing")
        fills = {r["fill"]: r["count"] for r in bins.where("not full").groupBy("fill").count().collect()}
        going_on = _open(fills, capacity)
        done.append(bins.where(~going_on))
        left, number = bins.where(going_on), number + 1
        if (tasks <= 1 and window == WINDOW) or left.isEmpty():
            break
        tasks, window = -(-tasks // MERGE_WAYS), WINDOW
        if not order:
            left = left.coalesce(tasks)
    placed = reduce(DataFrame.unionByName, [*done, left])
    if order:
        by_order = placed.repartitionByRange(place, "sequence_id").sortWithinPartitions(place, "sequence_id")
        placed = saved(by_order.withColumn("sequence_id", F.monotonically_increasing_id()), "packing")
    before = F.expr("aggregate(slice(members, 1, at), 0L, (sum, m) -> sum + m.length)")
    return (placed.select("sequence_id", "members", F.posexplode("members").alias("at", "item"))
            .select("item.*", "sequence_id", before.alias("offset")))
