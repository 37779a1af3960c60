"""Exact search for the highest inner products with an M-tree.

Vectors get one more component that gives all of them the same length. The highest inner
product is then the nearest vector, and distances obey the triangle inequality. The tree's
nodes hold the vectors nearest to their pivot. A node's branches are rings around the pivot, each of
some pages of entries, and every level keeps the least and the largest distance to the pivot below it.

A query first searches the branch that may hold the nearest vectors. The k-th best found there
rules out most nodes and branches by these distances; only the others get to see the query, in
blocks, so tasks are bounded however large either table is. Inside a branch, pages are visited
in order of the least distance they allow, and stored distances rule out single entries.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import saved

PAGE, PAGES_PER_BRANCH, NODE, PIVOTS = 1024, 16, 4096, 256  # entries, pages, entries for each pivot, most pivots
RINGS = 1024  # steps of distance by which a node's entries are put in order
QUERY_BLOCK = 512
SLACK = 1e-6  # error allowed for in distances, as a share of them and of the vectors' length


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v, "<i8") for v in vectors]).astype(np.float64)


def scaled(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component times ``scale`` and rounded down.

    Rows with a null id, no vector, or a null or non-finite component are left out. An empty vector
    has product 0 with any other. Products must stay below 2^63.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")))


def _packed(vectors: DataFrame) -> DataFrame:
    """Vectors as little-endian bytes of equal length, shorter ones filled up with zeros."""
    widest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    @F.pandas_udf("binary")
    def pack(column: pd.Series) -> pd.Series:
        return column.map(lambda v: np.pad(np.asarray(v, "<i8"), (0, widest - len(v))).tobytes())

    return vectors.select("vec_id", pack("vector").alias("vector"))


def _placed(vectors: DataFrame, pivots: np.ndarray, length2: float) -> DataFrame:
    """Every vector with its nearest pivot and the distance to it."""

    @F.pandas_udf("pivot int, distance double")
    def nearest(column: pd.Series) -> pd.DataFrame:
        entries = _matrix(column)
        rest = np.sqrt(np.maximum(length2 - (entries**2).sum(1), 0))
        pivot_rest = np.sqrt(np.maximum(length2 - (pivots**2).sum(1), 0))
        distance2 = 2 * length2 - 2 * (entries @ pivots.T + np.outer(rest, pivot_rest))
        at = distance2.argmin(1)
        return pd.DataFrame({"pivot": at.astype("int32"),
                             "distance": np.sqrt(np.maximum(distance2[np.arange(len(at)), at], 0))})

    return vectors.select("vec_id", "vector", nearest("vector").alias("at")).select("vec_id", "vector", "at.*")


def _pages(placed: DataFrame, nodes: DataFrame) -> DataFrame:
    """The tree's pages, about PAGE entries each, numbered from the pivot outwards.

    Counts per ring give each ring its place in this order, and a hash deals the entries of a ring
    over its places, so that no node is sorted as a whole and equal vectors fill several pages.
    """
    ring = F.least(F.floor(F.try_divide("distance", "high") * RINGS), F.lit(RINGS - 1))
    ringed = (placed.join(F.broadcast(nodes.select("pivot", "high")), "pivot")
              .select("vec_id", "vector", "pivot", "distance", F.coalesce(ring, F.lit(0)).cast("int").alias("ring")))
    rings = ringed.groupBy("pivot", "ring").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("pivot").orderBy("ring")) - F.col("n")
    place = F.col("before") + F.pmod(F.xxhash64("vec_id", "vector"), F.col("n"))

    def page(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["distance", "vec_id"])
        return pd.DataFrame({
            "pivot": [key[0]], "branch": [key[1] // PAGES_PER_BRANCH], "low": [rows["distance"].min()],
            "high": [rows["distance"].max()], "ids": [rows["vec_id"].to_numpy("<i8").tobytes()],
            "distances": [rows["distance"].to_numpy("<f8").tobytes()], "vectors": [b"".join(rows["vector"])]})

    # At most PIVOTS * RINGS short rows are broadcast.
    return (ringed.join(F.broadcast(rings.withColumn("before", before)), ["pivot", "ring"])
            .withColumn("page", F.floor(place / PAGE)).select("vec_id", "vector", "pivot", "distance", "page").groupBy("pivot", "page")
            .applyInPandas(page, "pivot int, branch long, low double, high double, ids binary, distances binary, vectors binary"))


def _gap(low: str, high: str) -> Column:
    """The least distance of a query to anything ``low`` to ``high`` away from a pivot."""
    return F.greatest(F.col("to_pivot") - F.col(high), F.col(low) - F.col("to_pivot"), F.lit(0.0))


class _Best:
    """The k best (score, id) of a query, ties to the smaller id."""

    def __init__(self, k: int):
        self.k, self.heap = k, []

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for score, vec_id in zip(scores.tolist(), ids.tolist()):
            if len(self.heap) < self.k:
                heapq.heappush(self.heap, (score, -vec_id))
            else:
                heapq.heappushpop(self.heap, (score, -vec_id))

    @property
    def floor(self) -> float:
        return self.heap[0][0] if len(self.heap) == self.k else -np.inf


def _search(queries: pd.DataFrame, pages: pd.DataFrame, length2: float, k: int) -> pd.DataFrame:
    """The k best entries of a branch's ``pages`` for each query, best page first, without scores below ``floor``."""
    nodes, exact = [], np.float64 if length2 < 2**53 else np.int64  # all products are below the squared length
    for p in pages.itertuples():
        ids = np.frombuffer(p.ids, "<i8")
        nodes.append((ids, np.frombuffer(p.distances, "<f8"), np.frombuffer(p.vectors, "<i8").reshape(len(ids), -1).astype(exact)))
    whole = np.stack([np.frombuffer(v, "<i8") for v in queries["vector"]]).astype(exact)
    own2, to_pivot = queries["own2"].to_numpy(), queries["to_pivot"].to_numpy()
    least = np.maximum(to_pivot[:, None] - pages["high"].to_numpy(), pages["low"].to_numpy() - to_pivot[:, None])
    floors = [-np.inf if pd.isna(f) else int(f) for f in queries["floor"]]
    rows = []
    for q, query_id in enumerate(queries["vec_id"]):
        best = _Best(k)
        for at in np.argsort(least[q], kind="stable"):
            floor = max(best.floor, floors[q])
            # A score as high as the k-th best lies within this distance of the query.
            reach = np.inf if floor == -np.inf else _reach(own2[q] + length2 - 2 * float(floor), length2)
            if least[q, at] > reach:
                break
            ids, distances, vectors = nodes[at]
            first, last = np.searchsorted(distances, (to_pivot[q] - reach, to_pivot[q] + reach))
            scores = vectors[first:last] @ whole[q]
            good = (scores >= floor) & (ids[first:last] != query_id)
            if good.sum() > 4 * k:  # only scores that can be among the k best, with all their ties
                good &= scores >= np.partition(scores[good], -k)[-k]
            best.offer(scores[good], ids[first:last][good])
        rows += [(query_id, -vec_id, int(score)) for score, vec_id in best.heap]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")


def _reach(distance2: float, length2: float) -> float:
    return np.sqrt(max(distance2, 0)) * (1 + SLACK) + SLACK * (1 + np.sqrt(length2))


def _visited(routes: DataFrame, asked: DataFrame, pages: DataFrame, n_blocks: int, length2: float, k: int) -> DataFrame:
    """What queries find in the branches that ``routes`` sends them to."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    keys = ["pivot", "branch", "block"]
    sent = routes.withColumn("block", block).join(asked.select("vec_id", "vector", "own2"), "vec_id")
    wanted = routes.select("pivot", "branch", block.alias("block")).distinct()
    return (sent.groupBy(*keys).cogroup(pages.join(wanted, ["pivot", "branch"]).groupBy(*keys))
            .applyInPandas(lambda q, p: _search(q, p, length2, k), "query_id long, vec_id long, score long"))


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both have ``vec_id`` and ``vector`` (array of int). Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id. A query never finds its own id. Repeated
    query ids are asked once; repeated rows of ``vectors`` each take a rank. With fewer than
    ``k`` other rows, all are returned.
    """
    table = saved(_packed(vectors), "vectors")
    n_pivots = min(PIVOTS, 1 + table.count() // NODE)
    sample = table.dropDuplicates(["vector"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).toPandas()
    if not len(sample):
        return table.selectExpr("vec_id query_id", "1 rank", "vec_id", "0L score").limit(0)
    pivots = _matrix(sample["vector"])
    length2 = float(vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0])
    placed = saved(_placed(table, pivots, length2), "mtree")
    nodes = placed.groupBy("pivot").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
    pages = saved(_pages(placed, nodes), "pages")
    branches = pages.groupBy("pivot", "branch").agg(F.min("low").alias("from"), F.max("high").alias("upto"))

    @F.pandas_udf("own2 double, to_pivots array<double>")
    def distances(column: pd.Series) -> pd.DataFrame:
        points = _matrix(column)
        own2 = (points**2).sum(1)
        return pd.DataFrame({"own2": own2, "to_pivots": list(np.sqrt(np.maximum(own2[:, None] + length2 - 2 * points @ pivots.T, 0)))})

    asked = queries.select("vec_id").distinct().join(table, "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = saved(asked.withColumn("of", distances("vector")).select("vec_id", "vector", "of.*"), "queries")
    n_blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    near = (asked.select("vec_id", "own2", F.posexplode("to_pivots").alias("pivot", "to_pivot"))
            .join(F.broadcast(nodes), "pivot").withColumn("gap", _gap("low", "high")))  # at most PIVOTS nodes
    home = near.groupBy("vec_id").agg(F.min_by(F.struct("pivot", "to_pivot"), F.struct("gap", "to_pivot")).alias("at")).select("vec_id", "at.*")
    start = (home.join(branches, "pivot").groupBy("vec_id", "pivot", "to_pivot")
             .agg(F.min_by("branch", F.struct(_gap("from", "upto"), F.col("branch"))).alias("branch")))
    start = saved(start.withColumn("floor", F.lit(None).cast("long")), "routes")
    first = saved(_visited(start, asked, pages, n_blocks, length2, k), "found")

    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    distance = F.sqrt(F.greatest(F.col("own2") + length2 - 2 * F.col("floor").cast("double"), F.lit(0.0)))
    reach = F.when(F.col("floor").isNotNull(), distance * (1 + SLACK) + SLACK * (1 + length2**0.5)).otherwise(float("inf"))
    open_nodes = near.join(floors, "vec_id", "left").withColumn("reach", reach).where("gap <= reach")
    routes = (open_nodes.join(branches, "pivot").where(_gap("from", "upto") <= F.col("reach"))
              .join(start.select("vec_id", "pivot", "branch"), ["vec_id", "pivot", "branch"], "left_anti")
              .select("vec_id", "pivot", "branch", "to_pivot", "floor"))
    found = first.unionByName(_visited(saved(routes, "routes"), asked, pages, n_blocks, length2, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
