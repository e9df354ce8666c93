"""The two-tower neural matrix-factorisation model and its scoring paths.

    a = relu(Wu . P[user] + bu)     b = relu(Wi . Q[item] + bi)     score = sum_r a_r b_r

There is no bias term and scores are not capped. The factor tables P and Q
stay distributed (one row per user or item); only the two ``k x k`` dense
layers live on the driver. Each tower vector is computed once per user and
item, before any pairing, and pairs are scored by joining the tower tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revrec.functions.vectors import affine_relu, dot
from revrec.session import ship_package

_SCORES_AT_ONCE = 1 << 20  # of the score matrix in a ranking task


@dataclass
class DenseLayers:
    """The user and item dense layers: ``W`` is (k, k) with rows r and columns j."""

    wu: np.ndarray
    bu: np.ndarray
    wi: np.ndarray
    bi: np.ndarray

    @property
    def k(self) -> int:
        return int(self.wu.shape[0])

    def copy(self) -> "DenseLayers":
        return DenseLayers(self.wu.copy(), self.bu.copy(), self.wi.copy(), self.bi.copy())

    def as_list(self) -> list[np.ndarray]:
        return [self.wu, self.bu, self.wi, self.bi]

    @staticmethod
    def zeros(k: int) -> "DenseLayers":
        return DenseLayers(np.zeros((k, k)), np.zeros(k), np.zeros((k, k)), np.zeros(k))


class TwoTowerModel:
    """Weights plus the id dictionaries that map raw ids to factor rows.

    ``user_factors`` and ``item_factors`` are DataFrames (idx int, vec array<double>);
    ``customers`` is (customer_id, user) and ``products`` is (product_id, item).
    """

    def __init__(self, user_factors: DataFrame, item_factors: DataFrame, dense: DenseLayers,
                 customers: DataFrame, products: DataFrame, dropout_p: float = 0.5,
                 max_users: int | None = None, max_items: int | None = None):
        self.user_factors = user_factors
        self.item_factors = item_factors
        self.dense = dense
        self.customers = customers.select("customer_id", "user")
        self.products = products.select("product_id", "item")
        self.dropout_p = dropout_p
        self._max_users = max_users
        self._max_items = max_items

    @property
    def num_emb(self) -> int:
        return self.dense.k

    @property
    def max_users(self) -> int:
        if self._max_users is None:
            self._max_users = self.customers.count()
        return self._max_users

    @property
    def max_items(self) -> int:
        if self._max_items is None:
            self._max_items = self.products.count()
        return self._max_items

    # Tower vectors -------------------------------------------------------------------------
    def user_towers(self) -> DataFrame:
        return affine_relu(self.user_factors, self.dense.wu, self.dense.bu)

    def item_towers(self) -> DataFrame:
        return affine_relu(self.item_factors, self.dense.wi, self.dense.bi)

    def tower_vectors(self) -> DataFrame:
        """(side, idx, vec) for every user ('user') and item ('item')."""
        return (self.user_towers().select(F.lit("user").alias("side"), "idx", "vec")
                .unionByName(self.item_towers().select(F.lit("item").alias("side"), "idx", "vec")))

    # Scoring -------------------------------------------------------------------------------
    def encode(self, pairs: DataFrame) -> DataFrame:
        """Add ``user`` and ``item`` to raw (customer_id, product_id) pairs; unknown ids give null."""
        return (pairs.join(self.customers, "customer_id", "left")
                .join(self.products, "product_id", "left"))

    def score_indexed(self, pairs: DataFrame, user: str = "user", item: str = "item") -> DataFrame:
        """Add ``prediction`` to rows carrying dense ``user`` and ``item`` numbers (null if unknown)."""
        users = self.user_towers().select(F.col("idx").alias(user), F.col("vec").alias("_a"))
        items = self.item_towers().select(F.col("idx").alias(item), F.col("vec").alias("_b"))
        return (pairs.join(users, user, "left").join(items, item, "left")
                .withColumn("prediction", dot(F.col("_a"), F.col("_b")))
                .drop("_a", "_b"))

    def score_raw(self, pairs: DataFrame) -> DataFrame:
        """Add ``user``, ``item`` and ``prediction`` to raw (customer_id, product_id) pairs.

        The dictionaries are joined to the tower tables first (both keyed by the
        dense number), so the pair table, the large side, is shuffled for only two
        joins: one keyed by customer and one by product.
        """
        users = self.customers.join(
            self.user_towers().select(F.col("idx").alias("user"), F.col("vec").alias("_a")), "user")
        items = self.products.join(
            self.item_towers().select(F.col("idx").alias("item"), F.col("vec").alias("_b")), "item")
        return (pairs.join(users, "customer_id", "left").join(items, "product_id", "left")
                .withColumn("prediction", dot(F.col("_a"), F.col("_b")))
                .drop("_a", "_b"))

    # Catalogue ranking ---------------------------------------------------------------------
    def top_items(self, users: DataFrame, k: int = 10, users_per_cell: int = 4096,
                  items_per_cell: int = 65536) -> DataFrame:
        """(user, rank, item, product_id, prediction): each user's ``k`` best items.

        The (users x items) score matrix is cut into cells of bounded size. A
        cell's user towers and item towers meet in one task, which multiplies
        them with NumPy and keeps only each user's ``k`` best items (ties by
        product_id); no (user, item) pair is ever materialised as a row. The
        per-cell lists are then merged per user, a group of at most
        ``k * item cells`` rows.
        """
        ship_package(users.sparkSession)
        wanted = users.select("user").where(F.col("user").isNotNull()).distinct()
        factors = self.user_factors.join(wanted, F.col("idx") == F.col("user"), "left_semi")
        user_vecs = affine_relu(factors, self.dense.wu, self.dense.bu).withColumnRenamed("idx", "user")
        item_vecs = self.item_towers().join(self.products, F.col("idx") == F.col("item")) \
            .select("item", "product_id", "vec")
        n_users = max(1, factors.count())
        n_items = max(1, self.max_items)
        user_cells = math.ceil(n_users / users_per_cell)
        item_cells = math.ceil(n_items / items_per_cell)
        left = (user_vecs.withColumn("ub", F.pmod(F.xxhash64("user"), F.lit(user_cells)).cast("int"))
                .withColumn("ib", F.explode(F.sequence(F.lit(0), F.lit(item_cells - 1)))))
        right = (item_vecs.withColumn("ib", F.pmod(F.xxhash64("item"), F.lit(item_cells)).cast("int"))
                 .withColumn("ub", F.explode(F.sequence(F.lit(0), F.lit(user_cells - 1)))))
        cells = left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib")).applyInPandas(
            _cell_top_k(k), "user int, item int, product_id string, prediction double")
        order = Window.partitionBy("user").orderBy(F.desc("prediction"), F.asc("product_id"))
        return (cells.withColumn("rank", F.row_number().over(order).cast("int"))
                .where(F.col("rank") <= k))


def _cell_top_k(k: int):
    def top(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"user": pd.Series(dtype="int32"), "item": pd.Series(dtype="int32"),
                                 "product_id": pd.Series(dtype="object"),
                                 "prediction": pd.Series(dtype="float64")})
        right = right.sort_values("product_id", kind="stable").reset_index(drop=True)
        a = np.stack(left["vec"].to_numpy())
        b = np.stack(right["vec"].to_numpy())
        keep = min(k, len(b))
        users, items, preds = [], [], []
        at_once = max(1, _SCORES_AT_ONCE // len(b))
        for begin in range(0, len(a), at_once):
            scores = a[begin:begin + at_once] @ b.T
            kth = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1]
            for row, threshold in enumerate(kth):
                cand = np.nonzero(scores[row] >= threshold)[0]  # product_id order
                best = cand[np.argsort(-scores[row, cand], kind="stable")][:keep]
                users.append(np.full(len(best), left["user"].iat[begin + row]))
                items.append(best)
                preds.append(scores[row, best])
        chosen = np.concatenate(items)
        return pd.DataFrame({"user": np.concatenate(users).astype("int32"),
                             "item": right["item"].to_numpy()[chosen].astype("int32"),
                             "product_id": right["product_id"].to_numpy()[chosen],
                             "prediction": np.concatenate(preds)})
    return top
