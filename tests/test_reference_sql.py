"""Each job with reference SQL returns exactly what the SQL states, on two table sets."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from revrec.plans import feed_jobs, history_jobs, model_jobs, prepare_jobs, profile_jobs
from revrec.streaming import rating_trends, review_stats

CASES = [
    (profile_jobs, "project_ratings"), (profile_jobs, "customer_review_counts"),
    (profile_jobs, "product_review_counts"), (profile_jobs, "product_rating_stats"),
    (profile_jobs, "rating_distribution"), (profile_jobs, "preview"),
    (profile_jobs, "top_customers"), (profile_jobs, "top_products"),
    (profile_jobs, "top_product_ratings"), (profile_jobs, "cap_rows"),
    (prepare_jobs, "frequent_keys"), (prepare_jobs, "filter_long_tail"),
    (prepare_jobs, "long_tail_report"), (prepare_jobs, "matrix_shape"),
    (prepare_jobs, "customer_index"), (prepare_jobs, "product_index"),
    (prepare_jobs, "attach_indexes"), (prepare_jobs, "product_titles"),
    (prepare_jobs, "split_train_test"), (prepare_jobs, "split_train_test_by_hash"),
    (prepare_jobs, "prepare_ratings"), (prepare_jobs, "rating_triples"),
    (prepare_jobs, "lookup_customer"), (prepare_jobs, "user_history"),
    (prepare_jobs, "chunk_rows"), (prepare_jobs, "cold_test_entities"),
    (prepare_jobs, "mean_baseline_mse"), (prepare_jobs, "index_csv_round_trip"),
    (feed_jobs, "read_reviews"), (feed_jobs, "read_reviews_tolerant"),
    (feed_jobs, "bad_review_lines"), (feed_jobs, "read_review_dir"),
    (feed_jobs, "merge_feed_product_stats"), (feed_jobs, "stage_then_profile"),
    (model_jobs, "candidate_pairs"), (model_jobs, "model_config"), (model_jobs, "pack_requests"), (model_jobs, "bounded_pack_requests"),
    (history_jobs, "merge_review_history"), (history_jobs, "compare_delivery_with_history"),
    (history_jobs, "similar_products"),
]

STREAM_CASES = [
    (review_stats.stream_customer_review_counts, profile_jobs.CUSTOMER_REVIEW_COUNTS_SQL),
    (review_stats.stream_product_rating_stats, profile_jobs.PRODUCT_RATING_STATS_SQL),
    (review_stats.stream_rating_distribution, profile_jobs.RATING_DISTRIBUTION_SQL),
    (rating_trends.stream_rating_trends, rating_trends.STREAM_RATING_TRENDS_SQL),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, module, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(module, name)(spark, tables_dir)
    assert_same_rows(df, tables_dir, getattr(module, name.upper() + "_SQL"))


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[j.__name__ for j, _ in STREAM_CASES])
def test_stream_final_state_matches_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_delivery_staged_again_counts_once(spark, odd_dir, scratch_dir):
    for _ in range(2):
        df = feed_jobs.stage_then_profile(spark, odd_dir, scratch_dir)
    assert_same_rows(df, odd_dir, feed_jobs.STAGE_THEN_PROFILE_SQL)
