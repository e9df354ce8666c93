"""Full-batch gradients and momentum SGD over distributed parameter tables.

Parameters are handled in long form, (param, row, col, value), with ``param``
one of P, Q, Wu, bu, Wi, bi (biases use col 0). Each task computes partial
gradient sums for its rows with NumPy; partial sums are then added per entry
by an ordinary aggregate, so no group ever holds more than one entry's
partials and nothing but the dense layers reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revrec.model.evaluate import split_mse_table
from revrec.model.math import backward
from revrec.model.two_tower import DenseLayers, TwoTowerModel
from revrec.session import materialize, ship_package


LONG_SCHEMA = "param string, row int, col int, value double"
DENSE_NAMES = ["Wu", "bu", "Wi", "bi"]


def _emit(param: str, rows: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    n, k = values.shape
    return pd.DataFrame({"param": param, "row": np.repeat(rows, k).astype("int32"),
                         "col": np.tile(np.arange(k), n).astype("int32"),
                         "value": values.reshape(-1)})


def _partial_gradients(dense: DenseLayers):
    wu, bu, wi, bi = dense.as_list()
    k = dense.k

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {name: np.zeros_like(v) for name, v in zip(DENSE_NAMES, dense.as_list())}
        seen = False
        for batch in batches:
            if batch.empty:
                continue
            seen = True
            p = np.stack(batch["pvec"].to_numpy())
            q = np.stack(batch["qvec"].to_numpy())
            g = backward(p, q, batch["star_rating"].to_numpy(dtype=float), wu, bu, wi, bi)
            users, u_inv = np.unique(batch["user"].to_numpy(), return_inverse=True)
            items, i_inv = np.unique(batch["item"].to_numpy(), return_inverse=True)
            gp = np.zeros((len(users), k))
            np.add.at(gp, u_inv, g.p_rows)
            gq = np.zeros((len(items), k))
            np.add.at(gq, i_inv, g.q_rows)
            yield pd.concat([_emit("P", users, gp), _emit("Q", items, gq)], ignore_index=True)
            acc["Wu"] += g.wu
            acc["bu"] += g.bu
            acc["Wi"] += g.wi
            acc["bi"] += g.bi
        if seen:
            yield pd.concat([_emit("Wu", np.arange(k), acc["Wu"]), _emit("Wi", np.arange(k), acc["Wi"]),
                             _emit("bu", np.arange(k), acc["bu"][:, None]),
                             _emit("bi", np.arange(k), acc["bi"][:, None])], ignore_index=True)
    return run


def full_batch_gradients(rows: DataFrame, model: TwoTowerModel) -> DataFrame:
    """(param, row, col, grad): gradients of the mean loss over ``rows`` (user, item, star_rating).

    Only entries the rows touch appear; dropout is off.
    """
    ship_package(rows.sparkSession)
    n = rows.count()
    p = model.user_factors.select(F.col("idx").alias("user"), F.col("vec").alias("pvec"))
    q = model.item_factors.select(F.col("idx").alias("item"), F.col("vec").alias("qvec"))
    joined = rows.select("user", "item", "star_rating").join(p, "user").join(q, "item")
    partial = joined.select("user", "item", "star_rating", "pvec", "qvec").mapInPandas(
        _partial_gradients(model.dense), LONG_SCHEMA)
    return (partial.groupBy("param", "row", "col")
            .agg((F.sum("value") / F.lit(float(max(n, 1)))).alias("grad")))


def to_long(model: TwoTowerModel) -> DataFrame:
    """Every parameter entry of a model as (param, row, col, value)."""
    spark = model.user_factors.sparkSession

    def factors(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("param"), F.col("idx").alias("row"),
                         F.posexplode("vec").alias("col", "value")) \
            .select("param", "row", F.col("col").cast("int"), "value")

    dense_rows = []
    for name, value in zip(DENSE_NAMES, model.dense.as_list()):
        matrix = value if value.ndim == 2 else value[:, None]
        for r in range(matrix.shape[0]):
            for c in range(matrix.shape[1]):
                dense_rows.append((name, r, c, float(matrix[r, c])))
    dense_df = spark.createDataFrame(dense_rows, LONG_SCHEMA)
    return factors(model.user_factors, "P").unionByName(factors(model.item_factors, "Q")) \
        .unionByName(dense_df)


def from_long(params: DataFrame, template: TwoTowerModel) -> TwoTowerModel:
    """Rebuild a model from long-form parameters, keeping the template's dictionaries."""
    def factors(name: str) -> DataFrame:
        return (params.where(F.col("param") == name).groupBy("row")
                .agg(F.array_sort(F.collect_list(F.struct("col", "value"))).alias("_s"))
                .select(F.col("row").alias("idx"),
                        F.transform("_s", lambda s: s["value"]).alias("vec")))

    k = template.dense.k
    dense = {name: np.zeros((k, k)) if name.startswith("W") else np.zeros(k) for name in DENSE_NAMES}
    for r in params.where(F.col("param").isin(DENSE_NAMES)).collect():  # 2k^2 + 2k entries
        if r["param"].startswith("W"):
            dense[r["param"]][r["row"], r["col"]] = r["value"]
        else:
            dense[r["param"]][r["row"]] = r["value"]
    return TwoTowerModel(factors("P"), factors("Q"),
                         DenseLayers(dense["Wu"], dense["bu"], dense["Wi"], dense["bi"]),
                         template.customers, template.products, template.dropout_p,
                         template._max_users, template._max_items)


def sgd_update(params: DataFrame, velocity: DataFrame | None, grads: DataFrame,
               lr: float, momentum: float, wd: float) -> DataFrame:
    """(param, row, col, value, velocity) after ``v = m v - lr (g + wd theta); theta += v``.

    Every entry moves, with a zero gradient where the batch did not touch it.
    """
    keys = ["param", "row", "col"]
    joined = params.join(grads, keys, "left")
    if velocity is not None:
        joined = joined.join(velocity.select(*keys, F.col("velocity").alias("_v")), keys, "left")
    else:
        joined = joined.withColumn("_v", F.lit(0.0))
    g = F.coalesce(F.col("grad"), F.lit(0.0))
    v = F.lit(momentum) * F.coalesce(F.col("_v"), F.lit(0.0)) - F.lit(lr) * (g + F.lit(wd) * F.col("value"))
    return joined.select(*keys, (F.col("value") + v).alias("value"), v.alias("velocity"))


def gradient_descent_steps(model: TwoTowerModel, triples: DataFrame, steps: int = 3,
                           lr: float = 0.02, momentum: float = 0.9, wd: float = 0.0) -> DataFrame:
    """(step, train_mse, test_mse) for full-batch momentum steps 0..steps from ``model``."""
    spark: SparkSession = triples.sparkSession
    train = materialize(triples.where(F.col("split") == "train"))
    params = materialize(to_long(model))
    velocity = None
    history = []
    current = model
    for step in range(steps + 1):
        mse = split_mse_table(current.score_indexed(triples))
        history.append((step, mse.get("train"), mse.get("test")))
        if step == steps:
            break
        grads = full_batch_gradients(train, current)
        updated = materialize(sgd_update(params, velocity, grads, lr, momentum, wd))
        params = updated.select("param", "row", "col", "value")
        velocity = updated.select("param", "row", "col", "velocity")
        current = from_long(params, model)
    schema = T.StructType([T.StructField("step", T.IntegerType()),
                           T.StructField("train_mse", T.DoubleType()),
                           T.StructField("test_mse", T.DoubleType())])
    return spark.createDataFrame(history, schema)
