"""Exact search for the vectors with the largest inner products.

Vectors are dealt over shards by their ids and each shard builds a KD-tree:
halves at the median of the widest dimension, each node with the tight bounding
box of its vectors. No vector in a box scores higher than the box's best corner,
so a search opens boxes in the order of that bound and stops when the next one
cannot reach the k-th best score so far. A query first searches the shard it is
in itself, then three more, then twelve and so on. The k-th best score of all shards so far
goes with it each time: boxes below it stay closed, and a round brings back few vectors
besides those that improve the result, however many shards there are.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a leaf, queries that visit a shard together, and how many times as many shards each round has seen.
LEAF, QUERIES, WIDER = 64, 4096, 4
#: Vectors in a shard; large tables have ``SHARDS`` larger ones, or as many as keep a shard at ``COMPONENTS`` numbers.
SHARD, SHARDS, COMPONENTS = 2048, 256, 1 << 22

_FOUND = "query_id long, vec_id long, score long"


class Tree:
    """A KD-tree over vectors of one length; ``ids`` ascend within each leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.leaves: list[tuple[np.ndarray, np.ndarray] | None] = []
        self.children: list[tuple[int, int]] = []
        self.least: list[int] = []
        lows, highs = [], []

        def build(rows: np.ndarray) -> int:
            node, own = len(self.leaves), vectors[rows]
            low, high = own.min(0), own.max(0)
            lows.append(low)
            highs.append(high)
            self.least.append(int(ids[rows].min()))
            self.leaves.append(None)
            self.children.append((0, 0))
            if len(rows) <= LEAF:
                rows = rows[np.argsort(ids[rows])]
                self.leaves[node] = (ids[rows], vectors[rows])
            else:
                widest = int((high - low).argmax()) if own.shape[1] else 0
                half = len(rows) // 2
                # equal values are split by id, so copies of one vector fill both halves
                order = np.lexsort((ids[rows], own[:, widest])) if own.shape[1] else np.argsort(ids[rows])
                self.children[node] = (build(rows[order[:half]]), build(rows[order[half:]]))
            return node

        build(np.arange(len(ids)))
        self.low, self.high = np.array(lows), np.array(highs)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score possible in each node's box, for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, k: int, own: int, least: float) -> list[tuple[float, int]]:
        """The ``k`` best (score, -id) without ``own``, leaving out scores below ``least``."""
        best: list[tuple[float, int]] = []
        queue = [(-bounds[0], self.least[0], 0)]
        while queue:
            bound, first, node = heapq.heappop(queue)
            if -bound < least:
                break
            if len(best) == k and (-bound, -first) < best[0]:
                continue
            leaf = self.leaves[node]
            if leaf is None:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], self.least[child], child))
                continue
            ids, vectors = leaf
            scores = vectors @ query
            for i in np.flatnonzero(scores >= least).tolist():
                found = (float(scores[i]), -int(ids[i]))
                if -found[1] == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


def _by_length(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = table["vec_id"].to_numpy()
    lengths = np.array([len(v) for v in table["vector"]], np.int64)
    out = {}
    for n in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == n)
        flat = table["vector"].take(pa.array(rows)).combine_chunks().flatten()
        out[n] = (ids[rows], flat.to_numpy(zero_copy_only=False).reshape(len(rows), n), rows)
    return out


def _search(points: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    trees = {n: Tree(ids, vectors) for n, (ids, vectors, _) in _by_length(points).items()}
    found: list[tuple[int, int, float]] = []
    for n, (ids, vectors, rows) in _by_length(queries).items():
        if n not in trees:
            continue
        least = queries["least"].take(pa.array(rows)).to_numpy() if "least" in queries.column_names else np.full(len(rows), -np.inf)
        for own, query, bound, low in zip(ids.tolist(), vectors, trees[n].bounds(vectors), least.tolist()):
            found += [(own, -i, s) for s, i in trees[n].search(query, bound, k, own, low)]
    columns = list(zip(*found)) or [(), (), ()]
    limit = 2.0**63 - 1024
    scores = np.clip(np.array(columns[2], float), -limit, limit).astype(np.int64)
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": scores})


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Takes ``vec_id`` (long) and ``vector``, an array of whole numbers; ``is_query`` is
    an SQL condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go by the smaller id and a query with fewer partners
    gets all. Rows whose id or vector is null, or whose vector holds null, NaN or
    infinity, take no part. Only vectors of equal length are compared. Of rows that
    share an id the smallest vector counts. Scores are exact up to 2**53.
    """
    sound = "vec_id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    points = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).filter(sound)
    points = points.groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint()
    rows, asking, components = points.agg(F.count("*"), F.count(F.when(F.expr(is_query), 1)), F.sum(F.size("vector"))).first()
    shards = max(rows // max(SHARD, rows // SHARDS), (components or 0) // COMPONENTS) + 1
    points = points.withColumn("shard", F.expr(f"pmod(xxhash64(vec_id), {shards})"))

    def at_home(table: pa.Table) -> pa.Table:
        return _search(table, table.filter(table["wanted"]), k)

    best = points.withColumn("wanted", F.expr(is_query)).groupBy("shard").applyInArrow(at_home, _FOUND).checkpoint()
    seen = 1
    while seen < shards:
        upto = min(shards, seen * WIDER)
        parties = asking * (upto - seen) // shards // QUERIES + 1
        best = _ranked(best.union(_visits(points, is_query, best, k, shards, range(seen, upto), parties)), k).drop("rank").checkpoint()
        seen = upto
    return _ranked(best, k).select("query_id", "rank", "vec_id", "score")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _visits(points: DataFrame, is_query: str, best: DataFrame, k: int, shards: int, steps: range, parties: int) -> DataFrame:
    """What the queries find in the shards that lie ``steps`` after their own, no worse than their ``best`` so far."""
    reached = best.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    queries = points.filter(is_query).join(reached, F.col("vec_id") == F.col("query_id"), "left")
    visitors = queries.select(
        F.col("vec_id").alias("vec_id"), F.col("vector").alias("vector"), F.coalesce(F.col("least").cast("double"), F.lit(float("-inf"))).alias("least"),
        F.expr(f"pmod(xxhash64(vec_id, 'party'), {parties})").alias("party"),
        F.explode(F.expr(f"transform(sequence({steps[0]}L, {steps[-1]}L), x -> (shard + x) % {shards})")).alias("shard"),
    )
    hosts = points.withColumn("party", F.explode(F.expr(f"sequence(0L, {parties - 1}L)")))
    return (
        hosts.groupBy("shard", "party")
        .cogroup(visitors.groupBy("shard", "party"))
        .applyInArrow(lambda table, guests: _search(table, guests, k), _FOUND)
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 embeddings closest to every twentieth one, on components in steps of 1/64."""
    table = spark.read.parquet(f"{tables}/embeddings.parquet")
    steps = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 64).cast("double")))
    return nearest(table.select("vec_id", steps.alias("vector")), "vec_id % 20 = 0")
