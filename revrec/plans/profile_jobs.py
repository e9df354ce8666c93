"""Review-table profiling jobs: each reads the tables folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revrec.operators import approx, profile
from revrec.sources import tables

# Reference SQL (DuckDB) stating what each job returns, over views named as the tables.
PROJECT_RATINGS_SQL = """
SELECT seq, customer_id, product_id, star_rating, product_title FROM reviews
"""

CUSTOMER_REVIEW_COUNTS_SQL = """
SELECT customer_id, count(*) AS review_count FROM reviews
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

PRODUCT_REVIEW_COUNTS_SQL = """
SELECT product_id, count(*) AS review_count FROM reviews
WHERE product_id IS NOT NULL GROUP BY product_id
"""

PRODUCT_RATING_STATS_SQL = """
SELECT product_id, avg(star_rating) AS average_rating, count(*) AS review_count
FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id
"""

RATING_DISTRIBUTION_SQL = """
SELECT star_rating, count(*) AS review_count,
       count(*) / sum(count(*)) OVER () AS share
FROM reviews WHERE star_rating IS NOT NULL GROUP BY star_rating
"""

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS rank,
       seq, customer_id, product_id, star_rating, product_title
FROM reviews ORDER BY seq LIMIT 5
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, customer_id) AS INTEGER) AS rank,
       customer_id, review_count
FROM (SELECT customer_id, count(*) AS review_count FROM reviews
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY review_count DESC, customer_id LIMIT 50
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, product_id) AS INTEGER) AS rank,
       product_id, review_count
FROM (SELECT product_id, count(*) AS review_count FROM reviews
      WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY review_count DESC, product_id LIMIT 50
"""

TOP_PRODUCT_RATINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, product_id) AS INTEGER) AS rank,
       product_id, average_rating, review_count
FROM (SELECT product_id, avg(star_rating) AS average_rating, count(*) AS review_count
      FROM reviews WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY review_count DESC, product_id LIMIT 50
"""

CAP_ROWS_SQL = """
SELECT seq, customer_id, product_id, star_rating FROM reviews ORDER BY seq LIMIT 999999
"""


def project_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.project_ratings(tables.reviews(spark, tables_dir))


def customer_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.customer_review_counts(tables.reviews(spark, tables_dir))


def product_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.product_review_counts(tables.reviews(spark, tables_dir))


def product_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.product_rating_stats(tables.reviews(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rating_distribution(tables.reviews(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return profile.preview(tables.reviews(spark, tables_dir), n)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return profile.top_customers(tables.reviews(spark, tables_dir), k)


def top_products(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return profile.top_products(tables.reviews(spark, tables_dir), k)


def top_product_ratings(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return profile.top_product_ratings(tables.reviews(spark, tables_dir), k)


def cap_rows(spark: SparkSession, tables_dir: str, n: int = 999_999) -> DataFrame:
    return profile.cap_rows(tables.reviews(spark, tables_dir), n)


def approx_top_products(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return approx.approx_top_products(tables.reviews(spark, tables_dir), k)
