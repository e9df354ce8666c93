"""Input and failures that the usual tables don't hold. All rows are made up for these tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from revrec.functions.requests import parse_payload
from revrec.operators.approx import approx_top_products
from revrec.operators.longtail import filter_long_tail
from revrec.plans import feed_jobs
from revrec.sources import  versions
from revrec.sources.stats_table import StatsTable
from revrec.streaming import review_stats

LONG_ID = "x" * 200_000 + '"\\' * 10_000


@pytest.mark.parametrize("payload,products", [
    ('{"customer_id":[1],"product_id":["a"]}', ["a"]),
    (' {"product_id": ["a", "b"], "customer_id": [1]} ', ["a", "b"]),
    (json.dumps({"customer_id": [1], "product_id": [LONG_ID]}), [LONG_ID]),
    ("{'customer_id':[1],'product_id':['a']}", None),
    ('{"customer_id":[1],"product_id":["a"]} trailing', None),
    ('{"customer_id":[1],"product_id":["a"]},{"customer_id":[1],"product_id":["a"]}', None),
    ('{"customer_id":["1"],"product_id":["a"]}', None),
    (None, None), ("", None),
])
def test_request_payloads(spark, payload, products):
    row = spark.createDataFrame([(payload,)], "payload string").select(parse_payload(F.col("payload")).alias("r")).first()
    assert (row["r"] and row["r"]["product_id"]) == products


def test_top_products_of_even_popularity(spark):
    reviews = spark.range(20_000).select(F.format_string("P%05d", "id").alias("product_id"))
    assert approx_top_products(reviews, 50).count() == 50


def test_staging_twice_gives_unique_seq(spark, sf_small, scratch_dir):
    once = feed_jobs.stage_review_feed(spark, sf_small, f"{scratch_dir}/out").count()
    rows = feed_jobs.stage_review_feed(spark, sf_small, f"{scratch_dir}/out")
    assert rows.count() == rows.select("seq").distinct().count() == 2 * once


def test_merge_after_a_failed_merge(spark, scratch_dir, monkeypatch):
    table = StatsTable(spark, f"{scratch_dir}/stats")
    table.create(spark.createDataFrame([("P1", 4)], "product_id string, star_rating int"))
    line = "\t".join(["US", "1", "R1", "P1", "2", "t", "E", "2", "0", "0", "N", "Y", "h", "b", "2015-01-01"])
    lines = spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string").withColumn("landed_at", F.current_timestamp())
    with monkeypatch.context() as broken:
        broken.setattr(versions.Versions, "commit", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            table.merge(lines)
    assert table.current().first()["review_count"] == 1
    assert table.merge(lines) and not table.merge(lines)
    assert (table.current().first()["review_count"], table.current().first()["average_rating"]) == (2, 3.0)


def test_only_a_missing_table_reads_as_nothing(spark, scratch_dir):
    assert versions.read_if_present(spark, f"{scratch_dir}/none") is None
    with open(os.path.join(scratch_dir, "broken.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="footer"):
        versions.read_if_present(spark, f"{scratch_dir}/broken.parquet").count()


def test_streams_read_tables_stored_as_folders(spark, sf_small, scratch_dir):
    reviews = spark.read.parquet(f"{sf_small}/reviews.parquet")
    reviews.repartition(3).write.parquet(f"{scratch_dir}/reviews.parquet")
    read = lambda folder: sorted(map(tuple, review_stats.stream_rating_distribution(spark, folder).collect()))
    assert read(scratch_dir) == read(sf_small)


def test_a_hot_product_is_split_in_the_long_tail_filter(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        hot = F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.format_string("P%04d", F.col("id") % 1000))
        reviews = spark.range(0, 60_000, 1, 8).select(
            F.col("id").alias("seq"), (F.col("id") % 5000).alias("customer_id"), hot.alias("product_id"),
            F.lit(5).alias("star_rating"), F.md5(F.col("id").cast("string")).alias("product_title"))
        kept = filter_long_tail(reviews)
        assert len(kept.collect()) == 60_000
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_ranking_a_large_block_holds_few_scores_at_once():
    import tracemalloc

    import numpy as np
    import pandas as pd

    from revrec.model.two_tower import _cell_top_k

    rng = np.random.default_rng(0)
    users = pd.DataFrame({"user": np.arange(300), "vec": list(rng.random((300, 2)))})
    items = pd.DataFrame({"item": np.arange(60_000), "product_id": [f"{i:06d}" for i in range(60_000)], "vec": list(rng.random((60_000, 2)))})
    tracemalloc.start()
    found = _cell_top_k(3)(users, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    best = np.argsort(-(np.stack(users["vec"])[:1] @ np.stack(items["vec"]).T)[0], kind="stable")[:3]
    assert len(found) == 900 and found["item"].tolist()[:3] == best.tolist()
    assert peak < 100e6
