"""The merged review history, the dense core and similar products beyond what SQL can state."""

from __future__ import annotations

from collections import Counter
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from revrec.operators import core, drift
from revrec.plans import history_jobs
from revrec.sources.parted_table import PartedTable

RATINGS = "seq long, customer_id long, product_id string, star_rating int, product_title string"


def test_delivery_merged_again_changes_nothing(spark, odd_dir, scratch_dir):
    history_jobs.merge_review_history(spark, odd_dir, scratch_dir)
    merged_again = history_jobs.merge_review_history(spark, odd_dir, scratch_dir)
    assert_same_rows(merged_again, odd_dir, history_jobs.MERGE_REVIEW_HISTORY_SQL)


def test_update_leaves_untouched_parts_alone(spark, scratch_dir):
    table = PartedTable(spark, f"{scratch_dir}/table", "id", parts=16)

    def merge(old, new):
        return new if old is None else old.join(new.select("id"), "id", "left_anti").unionByName(new)
    table.update(spark.range(100).withColumn("v", F.lit("first")), merge)
    before = table.folders()
    table.update(spark.createDataFrame([(3, "second"), (500, "second")], "id long, v string"), merge)
    after = table.folders()
    assert 0 < sum(before.get(part) != folder for part, folder in after.items()) <= 2
    assert {row["id"]: row["v"] for row in table.read().collect()} == {i: "first" for i in range(100)} | {3: "second", 500: "second"}
    table.update(spark.createDataFrame([], "id long, v string"), merge)
    assert table.folders() == after and table.read().count() == 101


def random_reviews(spark, customers, products, rows, seed):
    random = np.random.default_rng(seed)
    made = [(i, int(c), f"p{int(p):03d}", int(r) or None, "t") for i, (c, p, r) in enumerate(zip(
        random.zipf(1.5, rows) % customers, random.zipf(1.3, rows) % products, random.integers(0, 6, rows)))]
    return made, spark.createDataFrame([*made, (rows, None, "p001", 3, "t"), (rows + 1, 1, None, 3, "t")], RATINGS)


@pytest.mark.parametrize("least", [(5, 10), (2, 3), (1, 1), (60, 500)])
def test_core_is_what_repeated_filtering_leaves(spark, least):
    rows, table = random_reviews(spark, 300, 120, 2500, 1)
    while True:
        customers, products = Counter(row[1] for row in rows), Counter(row[2] for row in rows)
        kept = [row for row in rows if customers[row[1]] >= least[0] and products[row[2]] >= least[1]]
        if len(kept) == len(rows):
            break
        rows = kept
    want = {(*row[:4], customers[row[1]], products[row[2]]) for row in rows}
    assert set(map(tuple, core.core_ratings(table, *least).collect())) == want


def test_column_comparison_without_a_side(spark):
    schema = "a int, b string"
    old = spark.createDataFrame([(1, "x"), (1, ""), (2, None)], schema)
    new = spark.createDataFrame([(None, "X"), (None, ""), (None, "")], schema)
    found = {row[0]: tuple(row)[1:] for row in drift.compare_columns(old, new, ["a", "b"]).collect()}
    assert found == {"a": (3, 0, 3, 3, 0, None), "b": (3, 1, 3, 0, 1, 0.5)}
    empty = drift.compare_columns(old.limit(0), new.limit(0), ["a", "b"]).collect()
    assert {tuple(row) for row in empty} == {("a", 0, 0, 0, 0, 0, None), ("b", 0, 0, 0, 0, 0, None)}


def test_first_merge_writes_the_history_once(spark, odd_dir, scratch_dir):
    from revrec.sources import tables
    from revrec.sources.review_history import ReviewHistory

    history_jobs.merge_review_history(spark, odd_dir, scratch_dir)
    history = ReviewHistory(spark, f"{scratch_dir}/history")
    assert history.table.versions.latest()[0] == 0
    assert not history.merge(tables.review_lines(spark, odd_dir))  # its files are known
