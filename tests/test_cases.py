"""Hand-worked cases on small tables built here, including nulls, ties and repeats."""

from __future__ import annotations

import gzip
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from revrec.model.math import backward
from revrec.model.two_tower import DenseLayers, TwoTowerModel
from revrec.operators import approx, indexing, longtail, prepare, profile, split
from revrec.plans import model_jobs, prepare_jobs
from revrec.schema import HEADER_LINE

# seq, customer_id, product_id, star_rating, product_title (null ids and ratings on purpose)
SMALL = [
    (1, 10, "A", 5, "Amp"), (2, 10, "B", 3, "Bolt"), (3, 10, "C", 4, "Cord"),
    (4, 20, "A", 4, "Amp v2"), (5, 20, "B", 2, None), (6, 30, "A", 1, "Amp v3"),
    (7, 40, "B", 5, None), (8, 40, "D", 3, "Dock"), (9, 10, "A", 3, None),
    (10, 20, "E", None, "Earbud"), (11, None, "E", 4, "Earbud"),
]
SCHEMA = "seq long, customer_id long, product_id string, star_rating int, product_title string"


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL, SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_counts_skip_null_keys(small):
    assert as_dict(profile.customer_review_counts(small), "customer_id", "review_count") == \
        {10: 4, 20: 3, 40: 2, 30: 1}


def test_rating_stats_count_null_ratings_but_do_not_average_them(small):
    stats = {r["product_id"]: (round(r["average_rating"], 6), r["review_count"])
             for r in profile.product_rating_stats(small).collect()}
    assert stats == {"A": (3.25, 4), "B": (3.333333, 3), "C": (4.0, 1), "D": (3.0, 1), "E": (4.0, 2)}


def test_rating_distribution_shares_out_of_rated_rows(small):
    got = {r["star_rating"]: (r["review_count"], r["share"])
           for r in profile.rating_distribution(small).collect()}
    assert got == {1: (1, 0.1), 2: (1, 0.1), 3: (3, 0.3), 4: (3, 0.3), 5: (2, 0.2)}


def test_long_tail_counts_once_on_unfiltered_rows(small):
    kept = longtail.filter_long_tail(small, 2, 2)
    assert sorted(r["seq"] for r in kept.collect()) == [1, 2, 4, 5, 7, 9, 10]


def test_dense_indexes_recount_and_break_ties_by_id(small):
    kept = longtail.filter_long_tail(small, 2, 2)
    assert as_dict(indexing.customer_index(kept), "customer_id", "user") == {10: 0, 20: 1, 40: 2}
    assert as_dict(indexing.product_index(kept), "product_id", "item") == {"A": 0, "B": 1, "E": 2}


def test_titles_skip_nulls_and_filtered_rows(small):
    kept = longtail.filter_long_tail(small, 2, 2)
    assert as_dict(indexing.product_titles(kept), "product_id", "product_title") == \
        {"A": "Amp v2", "B": "Bolt", "E": "Earbud"}


def test_user_history_keeps_repeated_pairs(small):
    kept = longtail.filter_long_tail(small, 2, 2)
    indexed = indexing.attach_indexes(kept, indexing.customer_index(kept), indexing.product_index(kept))
    assert [r["seq"] for r in indexing.user_history(indexed, 0).orderBy("rank").collect()] == [1, 9, 2]


def test_chunks_put_larger_chunks_first(spark):
    products = spark.range(11).select(F.col("id").cast("int").alias("item"),
                                      F.col("id").cast("string").alias("product_id"))
    sizes = [r["count"] for r in indexing.chunk_rows(products, 4).groupBy("chunk").count()
             .orderBy("chunk").collect()]
    assert sizes == [3, 3, 3, 2]


def test_dense_positions_form_a_bijection(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5003).alias("k"))
    from revrec.operators.dense_rank import dense_positions
    ranked = dense_positions(df, [F.desc("k")], "pos", num_partitions=5).collect()
    ordered = sorted(ranked, key=lambda r: -r["k"])
    assert [r["pos"] for r in ordered] == list(range(5000))


def test_exact_split_is_disjoint_complete_and_sized(spark):
    rows = spark.range(1, 1001).select(F.col("id").alias("seq"))
    split_rows = split.split_train_test(rows, 0.2, 0).collect()
    test = sorted(r["seq"] for r in split_rows if r["split"] == "test")
    assert len(split_rows) == 1000 and len(test) == 200
    import hashlib
    brute = sorted(range(1, 1001), key=lambda s: hashlib.md5(f"0:{s}".encode()).hexdigest())[:200]
    assert test == sorted(brute)


def test_batches_are_full_and_roll_over(spark):
    rows = spark.range(1, 2501).select(F.col("id").alias("seq"))
    got = split.assign_batches(rows, 1000, 2, 0).collect()
    sizes = {}
    for r in got:
        sizes[r["batch_id"]] = sizes.get(r["batch_id"], 0) + 1
    assert sorted(sizes.items()) == [(0, 1000), (1, 1000), (2, 1000), (3, 1000), (4, 1000)]
    e0 = [r["seq"] for r in sorted(got, key=lambda r: (r["epoch"], r["batch_id"])) if r["epoch"] == 0]
    assert sorted(e0) == list(range(1, 2501))


def test_heavy_hitters_stay_within_bound(spark):
    values = [("HOT",)] * 3000 + [(f"P{i % 700}",) for i in range(7000)]
    df = spark.createDataFrame(values, "product_id string").repartition(4)
    top = approx.approx_top_products(df, 5, counters=100).collect()
    assert top[0]["product_id"] == "HOT"
    assert abs(top[0]["review_count"] - 3000) <= 10000 / 101


def lines_df(spark, lines, name="incoming/f1.tsv"):
    return spark.createDataFrame([(name, i + 1, line, None) for i, line in enumerate(lines)],
                                 "file_name string, line_no long, line string, landed_at timestamp")


# A made-up landed file for the test: good, long, short, blank, bad-rating and quoted lines.
GOOD = "US\t10\tR1\t0012345678\t7\tTitle\tElectronics\t5\t1\t2\tN\tY\tHead\tBody\t2015-08-31"
LINES = [HEADER_LINE, GOOD, GOOD + "\textra", "US\t11\tR2\tP2\t8\tT\tE\t4", "",
         GOOD.replace("\t5\t1", "\tx\t1"), "US\t12\tR3\tP3\t9\t\"Open title\tE\t3\t0\t0\tN\tN\th\tb\t2015-01-01\r"]


def small_model(spark):
    customers = spark.createDataFrame([(10, 0), (20, 1), (40, 2)], "customer_id long, user int")
    products = spark.createDataFrame([("A", 0), ("B", 1), ("E", 2)], "product_id string, item int")
    p = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, -1.0]), (2, [2.0, 0.0])], "idx int, vec array<double>")
    q = spark.createDataFrame([(0, [0.5, 1.0]), (1, [1.0, 1.0]), (2, [0.0, 2.0])], "idx int, vec array<double>")
    dense = DenseLayers(np.array([[1.0, 0.5], [-1.0, 0.0]]), np.array([0.0, 0.5]),
                        np.array([[1.0, 1.0], [0.0, 2.0]]), np.array([0.5, 0.0]))
    return TwoTowerModel(p, q, dense, customers, products, 0.5)


def brute_score(model, user, item):
    pv = {r["idx"]: np.array(r["vec"]) for r in model.user_factors.collect()}
    qv = {r["idx"]: np.array(r["vec"]) for r in model.item_factors.collect()}
    a = np.maximum(model.dense.wu @ pv[user] + model.dense.bu, 0)
    b = np.maximum(model.dense.wi @ qv[item] + model.dense.bi, 0)
    return float(a @ b)


def test_one_row_gradients_match_finite_differences():
    p, q = np.array([[1.0, 2.0]]), np.array([[0.5, 1.0]])
    wu, bu = np.array([[1.0, 0.5], [-1.0, 0.0]]), np.array([0.0, 0.5])
    wi, bi = np.array([[1.0, 1.0], [0.0, 2.0]]), np.array([0.5, 0.0])
    g = backward(p, q, np.array([5.0]), wu, bu, wi, bi)
    assert g.prediction[0] == 4.0
    np.testing.assert_allclose(g.p_rows[0], [-2, -1])
    np.testing.assert_allclose(g.wu, [[-2, -4], [0, 0]])
    np.testing.assert_allclose(g.q_rows[0], [-2, -2])
    np.testing.assert_allclose(g.wi, [[-1, -2], [0, 0]])
    np.testing.assert_allclose(g.bu, [-2, 0])
    np.testing.assert_allclose(g.bi, [-2, 0])


# Made-up scoring requests for the test, against the small dictionaries above.
REQUESTS = [
    (1, '{"customer_id":[10,20],"product_id":["B","A"]}'),
    (2, '{"customer_id":[10],"product_id":["A","B"]}'),
    (3, '{"customer_id":[99,10],"product_id":["A","A"]}'),
    (4, '{"customer_id":[],"product_id":[]}'),
    (5, '{"customer_id":[10,20],"product_id":["A","B","E"]}'),
    (6, 'not json'),
    (7, '{"customer_id":["10"],"product_id":["A"]}'),
    (8, ' {"product_id": ["E"], "other": 1, "customer_id": [40]} '),
]


def test_blocked_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n_users, n_items, k = 30, 200, 3
    customers = spark.createDataFrame([(1000 + u, u) for u in range(n_users)], "customer_id long, user int")
    products = spark.createDataFrame([(f"P{i:03d}", i) for i in range(n_items)], "product_id string, item int")
    pv = rng.integers(-3, 4, (n_users, k)) / 4.0
    qv = rng.integers(-3, 4, (n_items, k)) / 4.0
    p = spark.createDataFrame([(u, pv[u].tolist()) for u in range(n_users)], "idx int, vec array<double>")
    q = spark.createDataFrame([(i, qv[i].tolist()) for i in range(n_items)], "idx int, vec array<double>")
    dense = DenseLayers(np.eye(k), np.zeros(k), np.eye(k), np.zeros(k))
    model = TwoTowerModel(p, q, dense, customers, products)
    users = spark.createDataFrame([(u,) for u in range(0, n_users, 2)], "user int")
    got = model.top_items(users, 5, users_per_cell=4, items_per_cell=32).collect()
    a, b = np.maximum(pv, 0), np.maximum(qv, 0)
    for u in range(0, n_users, 2):
        scores = a[u] @ b.T
        want = sorted(range(n_items), key=lambda i: (-scores[i], f"P{i:03d}"))[:5]
        mine = [r["item"] for r in sorted((r for r in got if r["user"] == u), key=lambda r: r["rank"])]
        assert mine == want


def test_prepare_ratings_splits_once(spark, small):
    prepared = prepare.prepare_ratings(small, 2, 2, 0.2, 0)
    first = {r["seq"]: r["split"] for r in prepared.rows.collect()}
    second = {r["seq"]: r["split"] for r in prepared.rows.collect()}
    assert first == second and sum(v == "test" for v in first.values()) == 2


def test_only_the_first_reviews_are_kept(spark):
    seqs = [-(1 << 40), -7, 0, 3, 4, 9_000, 9_001, 1 << 50]
    reviews = spark.createDataFrame([(seq, None, None, None) for seq in reversed(seqs)],
                                    "seq long, customer_id long, product_id string, star_rating int")
    for n in range(1, len(seqs) + 2):
        assert sorted(row["seq"] for row in profile.cap_rows(reviews, n).collect()) == seqs[:n]
    assert profile.cap_rows(reviews.limit(0), 5).count() == 0


def test_request_pairs_get_the_numbers_of_the_dictionaries(spark, sf_small):
    users = as_dict(prepare_jobs.customer_index(spark, sf_small), "customer_id", "user")
    items = as_dict(prepare_jobs.product_index(spark, sf_small), "product_id", "item")
    pairs = model_jobs.encode_pairs(spark, sf_small).collect()
    assert len(pairs) == model_jobs.unpack_requests(spark, sf_small).count()
    assert all(r["user"] == users.get(r["customer_id"]) and r["item"] == items.get(r["product_id"]) for r in pairs)


def test_estimated_shape_is_close(spark, sf_small):
    exact = prepare_jobs.matrix_shape(spark, sf_small).first()
    estimate = prepare_jobs.approx_matrix_shape(spark, sf_small).first()
    assert estimate["ratings"] == exact["ratings"]
    assert abs(estimate["users"] - exact["users"]) <= 0.03 * exact["users"] + 1
    assert abs(estimate["items"] - exact["items"]) <= 0.03 * exact["items"] + 1
