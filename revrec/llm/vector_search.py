"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order of its nearest pivots. Blocks of vectors
keep an inverted file per pivot, with the pivot's place in each vector's order.
A query adds up the files of its own nearest pivots, which ranks the block's
vectors by footrule distance, and only the best ranked are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revrec.llm.documents import stored
from revrec.session import ship_package

PIVOTS = 256
VECTORS_IN_BLOCK = 8192
QUERIES_IN_BLOCK = 2048


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def thinned_ids(vectors: DataFrame) -> DataFrame:
    """Distinct ids by length with their place by hash (share); of a common length about twice those wanted."""
    ids = vectors.select("size", "vec_id").distinct()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 62)) / float(1 << 62)
    # Stored, the few counts are known to be small and sent to every task, so no length meets in one.
    counts = stored(ids.groupBy("size").agg(F.count("*").alias("n")), "vector-lengths")
    return (ids.withColumn("share", share).join(counts, "size")
            .where(F.col("share") * F.col("n") <= 2 * 16 * PIVOTS).select("size", "vec_id", "share"))


def choose_pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Up to PIVOTS distinct vectors of each length, from 16 times as many ids chosen by hash."""
    order = Window.partitionBy("size").orderBy("share", "vec_id")
    chosen = thinned_ids(vectors).withColumn("place", F.row_number().over(order)).where(F.col("place") <= 16 * PIVOTS)
    sample = (vectors.select("size", "vec_id", "embedding").join(chosen, ["size", "vec_id"])
              .groupBy("size", "place").agg(F.min("embedding").alias("embedding")).orderBy("size", "place").toPandas())
    return {int(size): np.stack([np.array(v) for v in dict.fromkeys(map(tuple, own["embedding"]))][:PIVOTS]).astype(float)
            for size, own in sample.groupby("size")}


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` nearest pivots of each vector, nearest first."""
    distances = (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distances, axis=1, kind="stable")[:, :length]


class PermutationIndex:
    """The inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        order = np.argsort(ids, kind="stable")  # equal ranks then go to smaller ids
        self.ids, self.vectors, self.pivots = ids[order], vectors[order], pivots
        self.length = (len(pivots) + 1) // 2
        nearest = pivot_order(self.vectors, pivots, self.length)
        by_pivot = np.argsort(nearest, axis=None, kind="stable")
        self.rows, self.places = (side.astype(np.int32) for side in np.divmod(by_pivot, self.length))
        self.starts = np.searchsorted(nearest.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> list[tuple]:
        """The ``k`` nearest found of each query: query, vector, distance.

        Compared exactly are the ``share`` of vectors ranked best, at least 20 * k.
        """
        compared = min(len(self.ids), max(20 * k, int(share * len(self.ids))))
        found = []
        for query_id, query, own in zip(query_ids, queries, pivot_order(queries, self.pivots, self.length)):
            # The footrule distance is a constant less twice this sum over shared pivots.
            shared = np.zeros(len(self.ids), dtype=np.int32)
            for place, pivot in enumerate(own):
                files = slice(self.starts[pivot], self.starts[pivot + 1])
                shared[self.rows[files]] += self.length - np.maximum(place, self.places[files])
            least = np.partition(shared, -compared)[-compared]
            ahead, tied = np.flatnonzero(shared > least), np.flatnonzero(shared == least)
            rows = np.sort(np.append(ahead, tied[:compared - len(ahead)]))
            rows = rows[self.ids[rows] != query_id]
            distances = np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))
            best = np.argsort(distances, kind="stable")
            _, first = np.unique(self.ids[rows[best]], return_index=True)  # an id counts once
            found += [(query_id, self.ids[rows[i]], distances[i]) for i in best[np.sort(first)[:k]]]
        return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, share: float = 0.05) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; the rows for which ``is_query`` holds are
    queries, all others' neighbours included. Score is the Euclidean distance;
    equal ones go to the smaller vec_id. Vectors that are null, zero or hold null
    or non-finite components take no part, nor do rows without id; vectors of
    different lengths aren't compared. Rows that repeat an id count as one
    vector, at the smallest distance of any of them.
    """
    ship_package(vectors.sparkSession)
    used = stored(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.size("embedding").alias("size"), F.coalesce(is_query, F.lit(False)).alias("is_query")), "vectors")
    pivots = choose_pivots(used)
    counts = used.agg(F.count("*"), F.sum(F.col("is_query").cast("long"))).first()
    blocks = 1 + counts[0] // VECTORS_IN_BLOCK
    query_blocks = 1 + (counts[1] or 0) // QUERIES_IN_BLOCK
    # Every block of queries meets every block of vectors once.
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    stock = used.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
        "query_block", spread(query_blocks))
    queries = used.where("is_query").withColumn(
        "query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")).withColumn("block", spread(blocks))
    columns = ["query_id", "vec_id", "score"]

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({name: [] for name in columns})
        index = PermutationIndex(rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), pivots[int(rows["size"].iloc[0])])
        return pd.DataFrame(index.search(asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), k, share), columns=columns)

    cell = ["size", "block", "query_block"]
    found = queries.groupBy(cell).cogroup(stock.groupBy(cell)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
