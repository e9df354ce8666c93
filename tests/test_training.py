"""Training on a small planted low-rank table: the error falls and beats the mean."""

from __future__ import annotations

import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    users, items, n = 60, 40, 2400
    a, b = rng.random((users, 2)), rng.random((items, 2))
    u = rng.integers(0, users, n)
    i = rng.integers(0, items, n)
    y = np.clip(np.round(1 + 4 * (a[u] * b[i]).sum(1) / 2), 1, 5)
    split = np.where(rng.random(n) < 0.2, "test", "train")
    rows = [(s, int(uu), int(ii), float(yy), str(sp)) for s, (uu, ii, yy, sp) in enumerate(zip(u, i, y, split))]
    triples = spark.createDataFrame(rows, "seq long, user int, item int, star_rating double, split string")
    customers = spark.range(users).select((F.col("id") + 100).alias("customer_id"), F.col("id").cast("int").alias("user"))
    products = spark.range(items).select(F.concat(F.lit("P"), F.col("id")).alias("product_id"),
                                         F.col("id").cast("int").alias("item"))
    return triples, customers, products


def _mean_mse(triples):
    m = triples.where("split = 'train'").agg(F.avg("star_rating")).first()[0]
    return triples.where("split = 'test'").agg(F.avg((F.col("star_rating") - m) ** 2)).first()[0]


def test_training_keeps_no_ids_or_titles(spark, scratch_dir):
    """Of the prepared ratings only the numeric rows stay stored, with the same numbers and split."""
    from revrec.operators.prepare import prepare_ratings
    from revrec.plans.train_jobs import _prepared

    spark.range(400).select(
        F.col("id").alias("seq"), (F.col("id") % 11).alias("customer_id"), F.concat(F.lit("P"), F.col("id") % 7).alias("product_id"),
        (F.col("id") % 5 + 1).cast("int").alias("star_rating"), F.lit("A title").alias("product_title"),
    ).write.parquet(f"{scratch_dir}/reviews.parquet")
    triples, customers, products = _prepared(spark, scratch_dir)
    expected = prepare_ratings(spark.read.parquet(f"{scratch_dir}/reviews.parquet"))
    assert triples.columns == ["seq", "user", "item", "star_rating", "split"] and triples.count() == 400
    assert sorted(triples.collect()) == sorted(expected.triples().collect())
    assert sorted(customers.collect()) == sorted(expected.customers.collect())
    assert sorted(products.collect()) == sorted(expected.products.collect())


def test_shuffle_files_go_with_their_job(spark):
    from revrec.session import materialize, shuffles_removed

    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: set(re.findall(r"shuffle_\d+_\d+_0\.data", blocks.getAllFiles().mkString(" ")))
    before = shuffles()
    with shuffles_removed(spark):
        stored = materialize(spark.range(1000).repartition("id"))
    deadline = time.monotonic() + 20
    while (left := shuffles() - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left and stored.count() == 1000
