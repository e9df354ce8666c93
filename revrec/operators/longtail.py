"""The long-tail filter: drop reviews of rare customers and rare products.

Both counts come from the unfiltered input in one pass; counts are not redone
after filtering, so this is not a k-core. The frequent keys are stored and then
applied with left-semi joins: adaptive execution broadcasts a key table that
turns out small at runtime and otherwise splits a hot product's partition, which
it can't do when a join reads keys straight from their aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.operators.profile import key_counts, project_ratings
from revrec.session import materialize


def frequent_keys(reviews: DataFrame, key: str, min_count: int) -> DataFrame:
    """Values of ``key`` with at least ``min_count`` rows (null keys form no group)."""
    return key_counts(reviews.select(key), key).where(F.col("review_count") >= min_count)


def frequent_keys_table(reviews: DataFrame, min_customer: int = 5, min_product: int = 10) -> DataFrame:
    """Frequent customers and products as one (side, key, review_count) table."""
    customers = frequent_keys(reviews, "customer_id", min_customer).select(
        F.lit("customer").alias("side"), F.col("customer_id").cast("string").alias("key"),
        "review_count")
    products = frequent_keys(reviews, "product_id", min_product).select(
        F.lit("product").alias("side"), F.col("product_id").alias("key"), "review_count")
    return customers.unionByName(products)


def filter_long_tail(reviews: DataFrame, min_customer: int = 5, min_product: int = 10) -> DataFrame:
    """Rows whose customer and product are both frequent in the unfiltered input."""
    ratings = project_ratings(reviews)
    customers = materialize(frequent_keys(ratings, "customer_id", min_customer).select("customer_id"))
    products = materialize(frequent_keys(ratings, "product_id", min_product).select("product_id"))
    return (ratings
            .join(customers, "customer_id", "left_semi")
            .join(products, "product_id", "left_semi")
            .select("seq", "customer_id", "product_id", "star_rating", "product_title"))


def matrix_shape(kept: DataFrame) -> DataFrame:
    """Distinct kept customers and products and the kept row count."""
    return kept.agg(F.count_distinct("customer_id").cast("long").alias("users"),
                    F.count_distinct("product_id").cast("long").alias("items"),
                    F.count(F.lit(1)).alias("ratings"))


def approx_matrix_shape(kept: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Like :func:`matrix_shape`, with HyperLogLog++ sketches for the distinct counts.

    The sketches merge per partition, so no distinct-value shuffle is needed;
    ``rsd`` is the relative standard deviation of each estimate.
    """
    return kept.agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("users"),
                    F.approx_count_distinct("product_id", rsd).cast("long").alias("items"),
                    F.count(F.lit(1)).alias("ratings"))


def long_tail_report(reviews: DataFrame, thresholds: list[tuple[int, int]]) -> DataFrame:
    """How much the filter removes at each (min_customer, min_product) pair.

    Per threshold pair, the unfiltered rows and the kept per-customer and
    per-product counts are tagged and reduced by one global aggregate.
    """
    all_rows = reviews.select(F.lit("row").alias("side"), F.lit(1).cast("long").alias("n"))
    reports = []
    for min_customer, min_product in thresholds:
        kept = filter_long_tail(reviews, min_customer, min_product)
        per_customer = kept.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")) \
            .select(F.lit("customer").alias("side"), "n")
        per_product = kept.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")) \
            .select(F.lit("product").alias("side"), "n")
        side = F.col("side")
        reports.append(
            all_rows.unionByName(per_customer).unionByName(per_product).agg(
                F.lit(min_customer).alias("min_customer"),
                F.lit(min_product).alias("min_product"),
                F.count_if(side == "row").alias("rows_before"),
                F.coalesce(F.sum(F.when(side == "customer", F.col("n"))), F.lit(0)).cast("long")
                .alias("rows_after"),
                F.count_if(side == "customer").alias("customers_after"),
                F.count_if(side == "product").alias("products_after"),
                F.count_if((side == "customer") & (F.col("n") < min_customer)).alias("customers_short"),
                F.count_if((side == "product") & (F.col("n") < min_product)).alias("products_short")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
