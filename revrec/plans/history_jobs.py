"""Jobs over the whole review history: merging a delivery into it, comparing the two,
the dense core of the ratings and products alike by them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revrec.operators import core, drift, longtail, similarity
from revrec.plans.feed_jobs import DELIVERY_CTES
from revrec.plans.prepare_jobs import KEPT_CTE
from revrec.schema import REVIEW_FIELDS
from revrec.session import job_folder
from revrec.sources import review_text, tables
from revrec.sources.review_history import ReviewHistory

# Reference SQL (DuckDB) stating what each job returns, over views named as the tables.
_BOTH_CTES = "WITH " + DELIVERY_CTES + """,
delivered AS (
  SELECT nullif(f[1], '') AS marketplace, customer_id, review_id, product_id,
         CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS product_parent, product_title,
         nullif(f[7], '') AS product_category, star_rating, helpful_votes, total_votes, nullif(f[11], '') AS vine,
         nullif(f[12], '') AS verified_purchase, nullif(f[13], '') AS review_headline, review_body, review_date,
         landed_at, file_name, line_no
  FROM kept)
"""

MERGE_REVIEW_HISTORY_SQL = _BOTH_CTES + """,
both_rows AS (
  SELECT 'history' AS source, * EXCLUDE (seq), NULL AS landed_at, NULL AS file_name, seq AS place FROM reviews
  UNION ALL BY NAME SELECT 'delivery' AS source, * EXCLUDE (line_no), line_no AS place FROM delivered),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY source, landed_at DESC, file_name DESC, place DESC) AS age,
         count(*) OVER (PARTITION BY review_id) AS versions
  FROM both_rows)
SELECT source, CASE WHEN review_id IS NULL THEN 1 ELSE versions END AS versions, """ + ", ".join(REVIEW_FIELDS) + """
FROM ranked WHERE age = 1 OR review_id IS NULL
"""

COMPARE_DELIVERY_WITH_HISTORY_SQL = _BOTH_CTES + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, h.total AS history_rows, h.total - h.filled AS history_nulls, d.total AS delivery_rows,
       d.total - d.filled AS delivery_nulls, coalesce(v.unseen, 0) AS unseen_rows,
       CASE WHEN h.filled > 0 AND d.filled > 0 THEN round(v.difference / 2, 9) END AS distance
FROM (SELECT count(*) AS total, count({name}) AS filled FROM reviews) h,
     (SELECT count(*) AS total, count({name}) AS filled FROM delivered) d,
     (SELECT sum(coalesce(b.n, 0)) FILTER (WHERE a.n IS NULL) AS unseen,
             sum(abs(coalesce(a.n, 0) / (SELECT count({name}) FROM reviews)
                     - coalesce(b.n, 0) / (SELECT count({name}) FROM delivered))) AS difference
      FROM (SELECT {name}, count(*) AS n FROM reviews WHERE {name} IS NOT NULL GROUP BY 1) a
      FULL JOIN (SELECT {name}, count(*) AS n FROM delivered WHERE {name} IS NOT NULL GROUP BY 1) b USING ({name})) v"""
    for name in REVIEW_FIELDS)

SIMILAR_PRODUCTS_SQL = "WITH " + KEPT_CTE.format(min_customer=5, min_product=10) + """,
rated AS (
  SELECT customer_id, product_id, arg_max(star_rating, seq) AS rating
  FROM kept WHERE star_rating IS NOT NULL GROUP BY ALL),
lengths AS (SELECT product_id, sum(rating * rating) AS length FROM rated GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS similar_id, sum(a.rating * b.rating) AS dot, count(*) AS common_customers
  FROM rated a JOIN rated b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL),
scored AS (
  SELECT p.product_id, similar_id, round(dot / sqrt(CAST(a.length * b.length AS DOUBLE)), 9) AS similarity, common_customers
  FROM pairs p JOIN lengths a ON a.product_id = p.product_id JOIN lengths b ON b.product_id = similar_id
  WHERE a.length > 0 AND b.length > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id) AS rank FROM scored)
SELECT product_id, CAST(rank AS INTEGER) AS rank, similar_id, similarity, common_customers FROM ranked WHERE rank <= 10
"""


def merge_review_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the landed delivery into the stored history, and return each review in its latest version.

    The history is stored below ``out_dir`` by the first run, with the delivery; later runs merge only new files.
    """
    history = ReviewHistory(spark, f"{out_dir or job_folder(spark, 'merge_review_history')}/history")
    lines = tables.review_lines(spark, tables_dir)
    if history.table.versions.latest() is None:
        history.create(tables.reviews(spark, tables_dir), lines)
    else:
        history.merge(lines)
    return history.current()


def compare_delivery_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, unseen values and change of distribution in each column of the landed delivery."""
    delivery = review_text.parse_tolerant(tables.review_lines(spark, tables_dir))
    return drift.compare_columns(tables.reviews(spark, tables_dir), delivery, REVIEW_FIELDS)


def core_ratings(spark: SparkSession, tables_dir: str, min_customer: int = 5, min_product: int = 10) -> DataFrame:
    """The reviews left when rare customers and products are dropped until none is rare."""
    return core.core_ratings(tables.reviews(spark, tables_dir), min_customer, min_product)


def similar_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products most similar to each one that survives the long-tail filter."""
    return similarity.similar_products(longtail.filter_long_tail(tables.reviews(spark, tables_dir)), k)
