"""Rating-preparation jobs: long-tail filter, dictionaries, splits and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.operators import indexing, longtail, prepare, split
from revrec.session import job_folder
from revrec.sources import index_csv, tables

STRICT_THRESHOLDS = (30, 28)

# Reference SQL (DuckDB) stating what each job returns, over views named as the tables.
KEPT_CTE = """
kept AS (
  SELECT seq, customer_id, product_id, star_rating, product_title FROM reviews
  WHERE customer_id IN (SELECT customer_id FROM reviews WHERE customer_id IS NOT NULL
                        GROUP BY customer_id HAVING count(*) >= {min_customer})
    AND product_id IN (SELECT product_id FROM reviews WHERE product_id IS NOT NULL
                       GROUP BY product_id HAVING count(*) >= {min_product}))
"""
_INDEX_CTES = KEPT_CTE.format(min_customer=5, min_product=10) + """,
customers AS (
  SELECT customer_id, CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id) - 1 AS INTEGER)
         AS "user", count(*) AS review_count
  FROM kept GROUP BY customer_id),
products AS (
  SELECT product_id, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS INTEGER)
         AS item, count(*) AS review_count
  FROM kept GROUP BY product_id),
indexed AS (
  SELECT k.seq, k.customer_id, k.product_id, k.star_rating, k.product_title, c."user", p.item
  FROM kept k JOIN customers c USING (customer_id) JOIN products p USING (product_id)),
prepared AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('0:' || CAST(seq AS VARCHAR)))
                      <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split
  FROM indexed),
triples AS (
  SELECT seq, "user", item, CAST(star_rating AS DOUBLE) AS star_rating, split
  FROM prepared WHERE star_rating IS NOT NULL)
"""

FREQUENT_KEYS_SQL = """
SELECT 'customer' AS side, CAST(customer_id AS VARCHAR) AS key, count(*) AS review_count
FROM reviews WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 5
UNION ALL
SELECT 'product', product_id, count(*) FROM reviews
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 10
"""

FILTER_LONG_TAIL_SQL = "WITH " + KEPT_CTE.format(min_customer=5, min_product=10) + \
    "SELECT * FROM kept"

LONG_TAIL_REPORT_SQL = "WITH " + ",".join(
    KEPT_CTE.format(min_customer=c, min_product=p).replace("kept AS", f"kept_{c}_{p} AS")
    for c, p in [(5, 10), STRICT_THRESHOLDS]) + " " + " UNION ALL ".join(
    f"""SELECT {c} AS min_customer, {p} AS min_product,
       (SELECT count(*) FROM reviews) AS rows_before,
       (SELECT count(*) FROM kept_{c}_{p}) AS rows_after,
       (SELECT count(DISTINCT customer_id) FROM kept_{c}_{p}) AS customers_after,
       (SELECT count(DISTINCT product_id) FROM kept_{c}_{p}) AS products_after,
       (SELECT count(*) FROM (SELECT customer_id FROM kept_{c}_{p} GROUP BY 1
                              HAVING count(*) < {c})) AS customers_short,
       (SELECT count(*) FROM (SELECT product_id FROM kept_{c}_{p} GROUP BY 1
                              HAVING count(*) < {p})) AS products_short"""
    for c, p in [(5, 10), STRICT_THRESHOLDS])

MATRIX_SHAPE_SQL = "WITH " + KEPT_CTE.format(min_customer=5, min_product=10) + """
SELECT count(DISTINCT customer_id) AS users, count(DISTINCT product_id) AS items,
       count(*) AS ratings FROM kept
"""

CUSTOMER_INDEX_SQL = "WITH " + _INDEX_CTES + "SELECT * FROM customers"
PRODUCT_INDEX_SQL = "WITH " + _INDEX_CTES + "SELECT * FROM products"
ATTACH_INDEXES_SQL = "WITH " + _INDEX_CTES + "SELECT * FROM indexed"
SPLIT_TRAIN_TEST_SQL = "WITH " + _INDEX_CTES + "SELECT seq, split FROM prepared"
PREPARE_RATINGS_SQL = "WITH " + _INDEX_CTES + """
SELECT seq, customer_id, product_id, star_rating, "user", item, split FROM prepared
"""
RATING_TRIPLES_SQL = "WITH " + _INDEX_CTES + "SELECT * FROM triples"

SPLIT_TRAIN_TEST_BY_HASH_SQL = "WITH " + KEPT_CTE.format(min_customer=5, min_product=10) + """
SELECT seq, CASE WHEN md5('0:' || CAST(seq AS VARCHAR)) < '33333333' THEN 'test' ELSE 'train' END
       AS split FROM kept
"""

PRODUCT_TITLES_SQL = "WITH " + KEPT_CTE.format(min_customer=5, min_product=10) + """
SELECT product_id, arg_max(product_title, seq) FILTER (WHERE product_title IS NOT NULL)
       AS product_title
FROM kept GROUP BY product_id
"""

LOOKUP_CUSTOMER_SQL = "WITH " + _INDEX_CTES + \
    'SELECT "user", customer_id FROM customers WHERE "user" = 7'

USER_HISTORY_SQL = "WITH " + _INDEX_CTES + """
SELECT CAST(row_number() OVER (ORDER BY star_rating DESC NULLS LAST, item, seq) AS INTEGER) AS rank,
       seq, customer_id, product_id, item, star_rating, product_title
FROM indexed WHERE "user" = 7
"""

CHUNK_ROWS_SQL = "WITH " + _INDEX_CTES + """,
sized AS (SELECT count(*) // 40 AS q, count(*) % 40 AS r FROM products)
SELECT item, product_id,
       CAST(CASE WHEN q = 0 THEN item
                 WHEN item < r * (q + 1) THEN item // (q + 1)
                 ELSE r + (item - r * (q + 1)) // q END AS INTEGER) AS chunk
FROM products, sized
"""

COLD_TEST_ENTITIES_SQL = "WITH " + _INDEX_CTES + """
SELECT 'user' AS side, t."user" AS idx, CAST(c.customer_id AS VARCHAR) AS id,
       count(*) FILTER (WHERE split = 'test') AS test_rows
FROM triples t JOIN customers c USING ("user") GROUP BY t."user", c.customer_id
HAVING count(*) FILTER (WHERE split = 'train') = 0
UNION ALL
SELECT 'item', t.item, p.product_id, count(*) FILTER (WHERE split = 'test')
FROM triples t JOIN products p USING (item) GROUP BY t.item, p.product_id
HAVING count(*) FILTER (WHERE split = 'train') = 0
"""

MEAN_BASELINE_MSE_SQL = "WITH " + _INDEX_CTES + """,
m AS (SELECT avg(star_rating) AS train_mean FROM triples WHERE split = 'train')
SELECT (SELECT train_mean FROM m) AS train_mean,
       (SELECT avg(power(star_rating - (SELECT train_mean FROM m), 2)) FROM triples
        WHERE split = 'test') AS test_mse,
       (SELECT avg(star_rating) FROM triples) AS all_mean,
       (SELECT var_pop(star_rating) FROM triples) AS all_mse
"""

INDEX_CSV_ROUND_TRIP_SQL = "WITH " + _INDEX_CTES + """
SELECT 'customer' AS side, CAST(customer_id AS VARCHAR) AS id, "user" AS idx FROM customers
UNION ALL SELECT 'product', product_id, item FROM products
"""


def _kept(spark: SparkSession, tables_dir: str, min_customer: int = 5, min_product: int = 10):
    return longtail.filter_long_tail(tables.reviews(spark, tables_dir), min_customer, min_product)


def frequent_keys(spark: SparkSession, tables_dir: str, min_customer: int = 5,
                  min_product: int = 10) -> DataFrame:
    return longtail.frequent_keys_table(tables.reviews(spark, tables_dir), min_customer, min_product)


def filter_long_tail(spark: SparkSession, tables_dir: str, min_customer: int = 5,
                     min_product: int = 10) -> DataFrame:
    return _kept(spark, tables_dir, min_customer, min_product)


def long_tail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longtail.long_tail_report(tables.reviews(spark, tables_dir), [(5, 10), STRICT_THRESHOLDS])


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longtail.matrix_shape(_kept(spark, tables_dir))


def approx_matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longtail.approx_matrix_shape(_kept(spark, tables_dir))


def customer_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexing.customer_index(_kept(spark, tables_dir))


def product_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexing.product_index(_kept(spark, tables_dir))


def product_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indexing.product_titles(_kept(spark, tables_dir))


def _prepared(spark: SparkSession, tables_dir: str) -> prepare.PreparedRatings:
    return prepare.prepare_ratings(tables.reviews(spark, tables_dir))


def attach_indexes(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return p.rows.select("seq", "customer_id", "product_id", "star_rating", "product_title",
                         "user", "item")


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).rows.select("seq", "split")


def split_train_test_by_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _kept(spark, tables_dir)
    return split.split_train_test_by_hash(kept.select("seq"))


def prepare_ratings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare once and write the dictionaries (CSV) and both splits (Parquet).

    Returns the written rows, read back, so callers reuse the stored split.
    """
    out = out_dir or job_folder(spark, "prepare_ratings")
    p = _prepared(spark, tables_dir)
    index_csv.write_index(p.customers.select("customer_id", "user"), f"{out}/customer_index")
    index_csv.write_index(p.products.select("product_id", "item"), f"{out}/product_index")
    (p.rows.select("seq", "customer_id", "product_id", "star_rating", "product_title",
                   "user", "item", "split")
     .write.partitionBy("split").parquet(f"{out}/ratings"))
    rows = spark.read.parquet(f"{out}/ratings")
    return rows.select("seq", "customer_id", "product_id", "star_rating", "user", "item", "split")


def rating_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir).triples()


def lookup_customer(spark: SparkSession, tables_dir: str, user: int = 7) -> DataFrame:
    return indexing.lookup_customer(_prepared(spark, tables_dir).customers, user)


def user_history(spark: SparkSession, tables_dir: str, user: int = 7) -> DataFrame:
    return indexing.user_history(_prepared(spark, tables_dir).rows, user)


def chunk_rows(spark: SparkSession, tables_dir: str, n: int = 40) -> DataFrame:
    return indexing.chunk_rows(_prepared(spark, tables_dir).products, n)


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int = 1024,
                   epochs: int = 2, seed: int = 0) -> DataFrame:
    train = _prepared(spark, tables_dir).triples().where(F.col("split") == "train")
    return split.assign_batches(train, batch_size, epochs, seed)


def cold_test_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return prepare.cold_test_entities(p.triples(), p.customers, p.products)


def mean_baseline_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.mean_baseline_mse(_prepared(spark, tables_dir).triples())


def index_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both dictionaries as CSV and read them back with an explicit schema."""
    out = out_dir or job_folder(spark, "index_csv_round_trip")
    p = _prepared(spark, tables_dir)
    index_csv.write_index(p.customers.select("customer_id", "user"), f"{out}/customer_index")
    index_csv.write_index(p.products.select("product_id", "item"), f"{out}/product_index")
    customers = index_csv.read_index(spark, f"{out}/customer_index", "customer")
    products = index_csv.read_index(spark, f"{out}/product_index", "product")
    return customers.select(F.lit("customer").alias("side"),
                            F.col("customer_id").cast("string").alias("id"),
                            F.col("user").alias("idx")).unionByName(
        products.select(F.lit("product").alias("side"), F.col("product_id").alias("id"),
                        F.col("item").alias("idx")))
