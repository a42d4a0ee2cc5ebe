"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Near vectors have the same pivots near them, in much the same order. Each block of
vectors takes pivots from among its own, lists every vector under its nearest ones with
their places, and finds the vectors whose order differs least from a query's. Only
those are compared exactly. Every query meets every block, so no vector is out of reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.runs import Saved

BLOCK = 16384  # vectors that share an index
CHUNK = 1024  # queries that a task answers over one block
PIVOTS = 512  # a block's sample of itself
NEAREST = 64  # pivots under which a vector is listed
SHARE = 0.15  # of a block, how much is compared exactly
LEAST = 500  # vectors of a block compared exactly in any case


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _nearest_pivots(near: np.ndarray, n: int) -> np.ndarray:
    """Per row, the ``n`` columns with the greatest values, greatest first."""
    some = np.argpartition(-near, n - 1, axis=1)[:, :n]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


class PivotIndex:
    """Inverted files of one block: for each pivot, the vectors that have it among
    their nearest, and how near the front."""

    def __init__(self, vectors: np.ndarray, pivots: int = PIVOTS, nearest: int = NEAREST):
        self.vectors = vectors
        # One more coordinate gives all vectors the same length, so that the greatest
        # inner product is the smallest distance.
        squares = (vectors * vectors).sum(axis=1)
        self.length = np.sqrt(squares.max())
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))])
        self.pivots = lifted[:pivots]
        self.nearest = n = min(nearest, len(self.pivots))
        order = np.concatenate([_nearest_pivots(lifted[i : i + 4096] @ self.pivots.T, n) for i in range(0, len(lifted), 4096)])
        by_pivot = np.argsort(order, axis=None, kind="stable")
        self.listed, self.closeness = by_pivot // n, (n - by_pivot % n).astype(np.int32)
        self.starts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(self.pivots) + 1))

    def orders(self, queries: np.ndarray) -> np.ndarray:
        scaled = queries * (self.length / np.sqrt((queries * queries).sum(axis=1)))[:, None]
        return _nearest_pivots(scaled @ self.pivots[:, :-1].T, self.nearest)

    def candidates(self, order: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` vectors with the smallest footrule distance to a query's order.

        The footrule sums, over all pivots, how far apart their places are; an unlisted
        pivot has the place after the last. It is a constant less twice the sum of the
        lesser closeness of each pivot that both list, so only shared pivots are read.
        """
        if n >= len(self.vectors):
            return np.arange(len(self.vectors))
        common = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(order):
            those = slice(self.starts[pivot], self.starts[pivot + 1])
            common[self.listed[those]] += np.minimum(self.closeness[those], self.nearest - place)
        return np.argpartition(-common, n - 1)[:n]


def _search(vectors: pa.Table, queries: pa.Table, k: int, share: float, least: int) -> pa.Table:
    """The best ``k`` ids of one block for each query."""
    found = {"query": [], "vec_id": [], "score": []}
    if vectors.num_rows and queries.num_rows:
        vectors = vectors.sort_by("name")  # names are hashes, so the first are a random sample
        ids, index, asked = vectors["ids"].to_pylist(), PivotIndex(_matrix(vectors["embedding"])), _matrix(queries["wanted"])
        smallest = np.array([x[0] for x in ids])
        n = max(least, int(share * len(ids)))
        for name, query, order in zip(queries["query"].to_pylist(), asked, index.orders(asked)):
            some = index.candidates(order, n)
            scores = (index.vectors[some] * query).sum(axis=1)
            best = np.lexsort((smallest[some], -scores))[:k]
            each = sorted((-scores[b], i) for b in best for i in ids[some[b]])[:k]
            found["query"] += [name] * len(each)
            found["vec_id"] += [i for _, i in each]
            found["score"] += [-s for s, _ in each]
    return pa.table(found, schema=pa.schema([("query", pa.string()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 20, block: int = BLOCK, share: float = SHARE, least: int = LEAST) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` that the SQL condition
    ``queries`` picks, the ``k`` other rows with the greatest inner product, nearest first,
    then by smaller id. Scores are exact; a few neighbours in a hundred may be missed.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Rows take no
    part if their id or vector is null, the vector is zero, holds a null or an infinite
    or undefined number, or has another length than most. Of rows that share an id the
    greatest vector counts. Equal vectors are searched once, however many there are.
    With fewer than ``k`` other rows, all are listed.
    """
    saved = Saved(vectors.sparkSession, "neighbours")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    )
    rows = rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    rows = saved(rows.select("*", F.sha2(F.col("embedding").cast("string"), 256).alias("name"), F.size("embedding").alias("dim"), F.expr(queries).alias("asks")), "rows")
    usual = rows.groupBy("dim").count().orderBy(F.desc("count"), F.desc("dim")).first()
    rows = rows.where(F.col("dim") == (usual["dim"] if usual else 0))

    # Of equal vectors, k + 1 ids are enough for every answer: one may be the query's own.
    by_id = Window.partitionBy("name").orderBy("vec_id")
    first = rows.select("name", "vec_id", "embedding").withColumn("_place", F.row_number().over(by_id)).where(F.col("_place") <= k + 1)
    first = first.groupBy("name").agg(F.first("embedding").alias("embedding"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    asking = rows.where("asks").groupBy("name").agg(F.lit(True).alias("asks"))
    # Vectors of like length share a block: one very long vector would make all others look alike.
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    first = saved(first.join(asking, "name", "left").withColumn("band", F.round(F.log2(norm)).cast("int")), "vectors")
    bands = first.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    bands = bands.withColumn("start", F.sum("blocks").over(Window.orderBy("band")) - F.col("blocks"))  # a row for each power of two
    size = bands.agg(F.sum("blocks")).first()[0] or 1
    chunks = max(1, -(-first.where("asks").count() // CHUNK))

    spread = lambda n, seed: F.pmod(F.xxhash64("name", F.lit(seed)), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    stored = first.join(F.broadcast(bands), "band").select(
        "name", "embedding", "ids", (F.col("start") + spread(F.col("blocks"), 1)).alias("block"), each(chunks).alias("chunk")
    )
    asked = first.where("asks").select(F.col("name").alias("query"), F.col("embedding").alias("wanted"), spread(F.lit(chunks), 2).alias("chunk"), each(size).alias("block"))
    key = ["block", "chunk"]
    found = stored.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        lambda v, q: _search(v, q, k + 1, share, least), "query string, vec_id long, score double"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k + 1)
    found = found.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("_place", "vec_id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("name").alias("query")).join(found, "query")
        .select("query_id", F.posexplode(others).alias("rank", "x"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", "x.score")
    )
