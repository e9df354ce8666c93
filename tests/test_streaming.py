"""Streams restarted part-way give the batch results, with every row counted once."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from revrec.operators import profile
from revrec.sources import tables
from revrec.streaming import review_stats


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, one per landing, in seq order."""
    n = df.count()
    edges = [n * i // parts for i in range(parts + 1)]
    # A small test table: one ordered window is fine here.
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy("seq")) - 1)
    for i in range(parts):
        ranked.where((F.col("_r") >= edges[i]) & (F.col("_r") < edges[i + 1])).drop("_r") \
            .coalesce(1).write.parquet(os.path.join(folder, f"landing-{i}"))


def test_product_stats_survive_a_restart(spark, odd_dir, scratch_dir):
    reviews = tables.reviews(spark, odd_dir).select("seq", "customer_id", "product_id", "star_rating")
    staging = os.path.join(scratch_dir, "staging")
    _land(reviews, staging, 4)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    for i in range(4):
        # files land two at a time; each run is a restart from the checkpoint
        for name in os.listdir(os.path.join(staging, f"landing-{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(staging, f"landing-{i}", name), os.path.join(source, f"{i}-{name}"))
        if i % 2 == 1:
            stream = review_stats.review_stream(spark, source, "*.parquet", max_files_per_trigger=1)
            result = review_stats.run_product_stats(stream, table, checkpoint)
    want = {r["product_id"]: (r["review_count"], r["average_rating"])
            for r in profile.product_rating_stats(reviews).collect()}
    got = {r["product_id"]: (r["review_count"], r["average_rating"]) for r in result.collect()}
    assert got.keys() == want.keys()
    for key, (count, avg) in want.items():
        assert got[key][0] == count
        assert (avg is None and got[key][1] is None) or abs(got[key][1] - avg) < 1e-9
