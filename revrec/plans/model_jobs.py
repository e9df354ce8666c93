"""Model-side jobs that need only the prepared ratings: request handling, candidate
pairs, starting weights and the model configuration record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revrec.functions import requests as req
from revrec.model.init import init_table
from revrec.operators import prepare
from revrec.plans import recommend, serve
from revrec.sources import model_store, tables

# Reference SQL (DuckDB) for the jobs whose result it can state.
_PREPARED = """
WITH kept AS (
  SELECT seq, customer_id, product_id, star_rating, product_title FROM reviews
  WHERE customer_id IN (SELECT customer_id FROM reviews WHERE customer_id IS NOT NULL
                        GROUP BY customer_id HAVING count(*) >= 5)
    AND product_id IN (SELECT product_id FROM reviews WHERE product_id IS NOT NULL
                       GROUP BY product_id HAVING count(*) >= 10)),
customers AS (
  SELECT customer_id, CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id) - 1 AS INTEGER)
         AS "user" FROM kept GROUP BY customer_id),
products AS (
  SELECT product_id, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS INTEGER)
         AS item FROM kept GROUP BY product_id),
prepared AS (
  SELECT k.*, c."user", p.item,
         CASE WHEN row_number() OVER (ORDER BY md5('0:' || CAST(k.seq AS VARCHAR)))
                   <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS split
  FROM kept k JOIN customers c USING (customer_id) JOIN products p USING (product_id))
"""

CANDIDATE_PAIRS_SQL = _PREPARED + """
SELECT c.customer_id, c."user", p.product_id, p.item
FROM customers c, products p WHERE c."user" IN (7, 8)
"""

MODEL_CONFIG_SQL = _PREPARED + """
SELECT CAST((SELECT count(*) FROM customers) AS INTEGER) AS max_users,
       CAST((SELECT count(*) FROM products) AS INTEGER) AS max_items,
       512 AS num_emb, 0.5 AS dropout_p
"""

PACK_REQUESTS_SQL = _PREPARED + """,
test AS (SELECT seq, customer_id, product_id,
                row_number() OVER (ORDER BY seq) - 1 AS g, count(*) OVER () AS n
         FROM prepared WHERE split = 'test'),
chunked AS (
  SELECT *, CAST(CASE WHEN n // 40 = 0 THEN g
                      WHEN g < (n % 40) * (n // 40 + 1) THEN g // (n // 40 + 1)
                      ELSE (n % 40) + (g - (n % 40) * (n // 40 + 1)) // (n // 40) END AS INTEGER)
            AS chunk
  FROM test)
SELECT chunk, count(*) AS rows,
       '{"customer_id":' || to_json(list(customer_id ORDER BY seq)) || ',"product_id":' ||
       to_json(list(product_id ORDER BY seq)) || '}' AS payload
FROM chunked GROUP BY chunk
"""


BOUNDED_PACK_REQUESTS_SQL = _PREPARED + """,
test AS (SELECT seq, customer_id, product_id, row_number() OVER (ORDER BY seq) - 1 AS g, count(*) OVER () AS total
         FROM prepared WHERE split = 'test'),
sized AS (SELECT *, greatest(40, (total + 99) // 100) AS n FROM test),
chunked AS (
  SELECT *, CAST(CASE WHEN g < (total % n) * (total // n + 1) THEN g // (total // n + 1)
                      ELSE (total % n) + (g - (total % n) * (total // n + 1)) // (total // n) END AS INTEGER) AS chunk
  FROM sized)
SELECT chunk, count(*) AS rows,
       '{"customer_id":' || to_json(list(customer_id ORDER BY seq)) || ',"product_id":' ||
       to_json(list(product_id ORDER BY seq)) || '}' AS payload
FROM chunked GROUP BY chunk
"""


def _prepared(spark: SparkSession, tables_dir: str) -> prepare.PreparedRatings:
    return prepare.prepare_ratings(tables.reviews(spark, tables_dir))


def unpack_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return req.unpack_requests(tables.score_requests(spark, tables_dir))


def encode_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _prepared(spark, tables_dir)
    pairs = req.unpack_requests(tables.score_requests(spark, tables_dir))
    return (pairs.join(p.customers.select("customer_id", "user"), "customer_id", "left")
            .join(p.products.select("product_id", "item"), "product_id", "left")
            .select("request_id", "pos", "customer_id", "product_id", "user", "item"))


def pack_requests(spark: SparkSession, tables_dir: str, n: int = 40) -> DataFrame:
    return serve.pack_test_requests(_prepared(spark, tables_dir).rows, n)


def bounded_pack_requests(spark: SparkSession, tables_dir: str, pairs: int = 100) -> DataFrame:
    """The test pairs in requests of at most ``pairs`` each, and in no fewer than 40."""
    rows = _prepared(spark, tables_dir).rows
    total = rows.where(F.col("split") == "test").count()
    return serve.pack_test_requests(rows, max(40, -(-total // pairs)))


def candidate_pairs(spark: SparkSession, tables_dir: str, users: tuple[int, ...] = (7, 8)) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return recommend.candidate_pairs(p.customers, p.products, list(users))


def model_config(spark: SparkSession, tables_dir: str, num_emb: int = 512,
                 dropout_p: float = 0.5) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return model_store.model_config(spark, p.customers.count(), p.products.count(), num_emb,
                                    dropout_p)


def init_factors(spark: SparkSession, tables_dir: str, k: int = 4, magnitude: float = 60.0,
                 seed: int = 0) -> DataFrame:
    p = _prepared(spark, tables_dir)
    return init_table(spark, p.customers.count(), p.products.count(), k, magnitude, seed)
