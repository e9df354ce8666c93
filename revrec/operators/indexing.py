"""Dense id dictionaries and the per-row lookups built on them.

Customers and products left after the long-tail filter are numbered from 0,
most kept rows first, by a range-partitioned ranking (no single-task window
and no dictionary held on the driver).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.operators.dense_rank import dense_positions
from revrec.operators.profile import key_counts


def customer_index(kept: DataFrame) -> DataFrame:
    """(customer_id, user, review_count): kept customers by kept count desc, then id."""
    counts = key_counts(kept.select("customer_id"), "customer_id")
    ranked = dense_positions(counts, [F.desc("review_count"), F.asc("customer_id")], "user")
    return ranked.select("customer_id", F.col("user").cast("int").alias("user"), "review_count")


def product_index(kept: DataFrame) -> DataFrame:
    """(product_id, item, review_count): kept products by kept count desc, then id (binary order)."""
    counts = key_counts(kept.select("product_id"), "product_id")
    ranked = dense_positions(counts, [F.desc("review_count"), F.asc("product_id")], "item")
    return ranked.select("product_id", F.col("item").cast("int").alias("item"), "review_count")


def attach_indexes(kept: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``user`` and ``item`` to each kept row by exact id equality."""
    return (kept.join(customers.select("customer_id", "user"), "customer_id")
            .join(products.select("product_id", "item"), "product_id")
            .select("seq", "customer_id", "product_id", "star_rating", "product_title",
                    "user", "item"))


def product_titles(kept: DataFrame) -> DataFrame:
    """The non-null title of each kept product's latest kept row (null if none)."""
    return (kept.groupBy("product_id")
            .agg(F.max_by("product_title",
                          F.when(F.col("product_title").isNotNull(), F.col("seq")))
                 .alias("product_title")))


def lookup_customer(customers: DataFrame, user: int) -> DataFrame:
    """The raw customer id numbered ``user``, or no row."""
    return customers.where(F.col("user") == F.lit(user)).select("user", "customer_id")


def user_history(indexed: DataFrame, user: int) -> DataFrame:
    """One user's kept rows, best rated first (nulls last), then item, then seq."""
    rows = indexed.where(F.col("user") == F.lit(user))
    ranked = dense_positions(
        rows, [F.desc_nulls_last("star_rating"), F.asc("item"), F.asc("seq")], "pos")
    return ranked.select((F.col("pos") + 1).cast("int").alias("rank"), "seq", "customer_id",
                         "product_id", "item", "star_rating", "product_title")


def chunk_of(position, total: int, n: int):
    """Chunk of a 0-based position when ``total`` ordered rows are cut into ``n``
    contiguous chunks, the first ``total mod n`` of them one row larger."""
    q, r = divmod(total, n)
    big = r * (q + 1)
    if q == 0:
        return (position / F.lit(1)).cast("int")
    return F.when(position < big, F.floor(position / F.lit(q + 1))) \
        .otherwise(F.lit(r) + F.floor((position - F.lit(big)) / F.lit(q))).cast("int")


def chunk_rows(products: DataFrame, n: int = 40) -> DataFrame:
    """Cut the catalogue, in item order, into ``n`` request chunks (larger first)."""
    total = products.count()
    return products.select("item", "product_id",
                           chunk_of(F.col("item"), total, n).alias("chunk"))
