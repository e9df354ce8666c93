"""Profiling of the review table: counts, rating statistics and top-k lists.

All aggregates are partial/final hash aggregates, so a product holding a large
share of the rows is pre-aggregated on every map task before the shuffle.
Top-k lists cut with an ordered limit (``TakeOrderedAndProject``) before any
ranking window, so the window only ever sees ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revrec.schema import RATING_COLUMNS


def project_ratings(reviews: DataFrame, with_title: bool = True) -> DataFrame:
    """Keep the columns the rating work needs; the scan reads only these."""
    cols = RATING_COLUMNS if with_title else RATING_COLUMNS[:-1]
    return reviews.select(*cols)


def key_counts(df: DataFrame, key: str, name: str = "review_count") -> DataFrame:
    """Rows per non-null value of ``key``; every row counts."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias(name)))


def customer_review_counts(reviews: DataFrame) -> DataFrame:
    return key_counts(reviews.select("customer_id"), "customer_id")


def product_review_counts(reviews: DataFrame) -> DataFrame:
    return key_counts(reviews.select("product_id"), "product_id")


def product_rating_stats(reviews: DataFrame) -> DataFrame:
    """Mean of the non-null ratings and the count of all rows, per product."""
    return (reviews.select("product_id", "star_rating")
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.avg("star_rating").alias("average_rating"),
                 F.count(F.lit(1)).alias("review_count")))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Count and share of each non-null rating.

    The denominator comes from the grouped counts themselves (one row per
    rating value), so the table is scanned once.
    """
    counts = key_counts(reviews.select("star_rating"), "star_rating")
    total = F.sum("review_count").over(Window.partitionBy(F.lit(0)))
    # The window runs over one row per distinct rating value, not over reviews.
    return counts.select("star_rating", "review_count",
                         (F.col("review_count") / total).alias("share"))


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k.

    The limit runs first as a distributed top-k, so the numbering window sees
    at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers(reviews: DataFrame, k: int = 50) -> DataFrame:
    counts = customer_review_counts(reviews)
    return ranked_top(counts, k, [F.desc("review_count"), F.asc("customer_id")]) \
        .select("rank", "customer_id", "review_count")


def top_products(reviews: DataFrame, k: int = 50) -> DataFrame:
    counts = product_review_counts(reviews)
    return ranked_top(counts, k, [F.desc("review_count"), F.asc("product_id")]) \
        .select("rank", "product_id", "review_count")


def top_product_ratings(reviews: DataFrame, k: int = 50) -> DataFrame:
    """Mean rating of the ``k`` most reviewed products (not the best rated)."""
    stats = product_rating_stats(reviews)
    return ranked_top(stats, k, [F.desc("review_count"), F.asc("product_id")]) \
        .select("rank", "product_id", "average_rating", "review_count")


def profile_history(history: DataFrame, delivery: DataFrame, k: int = 50) -> DataFrame:
    """Ratings, and the ``k`` customers and products with most reviews, over both tables.

    One row per section and rank; new_rows are those from the delivery.
    """
    columns = ["star_rating", "customer_id", "product_id"]
    rows = history.select(*columns, F.lit(0).alias("is_new")).union(delivery.select(*columns, F.lit(1)))
    null = F.lit(None).cast("double")

    def counts(key: str, average=null) -> DataFrame:
        return (rows.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count("*").alias("review_count"), F.sum("is_new").alias("new_rows"),
                     average.alias("average_rating")))

    def section(name: str, key: str, ranked: DataFrame, share=null) -> DataFrame:
        return ranked.select(F.lit(name).alias("section"), "rank", F.col(key).cast("string").alias("value"),
                             "review_count", "new_rows", "average_rating", share.alias("share"))

    # Windows over all ratings see one row per distinct rating value.
    ratings = counts("star_rating").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("review_count"), "star_rating")).cast("int"))
    share = F.col("review_count") / F.sum("review_count").over(Window.partitionBy(F.lit(0)))
    customers = ranked_top(counts("customer_id"), k, [F.desc("review_count"), F.asc("customer_id")])
    products = ranked_top(counts("product_id", F.avg("star_rating")), k, [F.desc("review_count"), F.asc("product_id")])
    return (section("rating", "star_rating", ratings, share)
            .union(section("customer", "customer_id", customers)).union(section("product", "product_id", products)))


def preview(reviews: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` reviews in delivery order."""
    return ranked_top(reviews, n, [F.asc("seq")]) \
        .select("rank", "seq", "customer_id", "product_id", "star_rating", "product_title")


def nth_smallest(values: DataFrame, name: str, n: int) -> int | None:
    """The ``n``-th smallest whole number in a column, or None if it holds fewer.

    Each pass counts values in 4096 equal parts of the range that is still
    possible, so only these counts reach the driver.
    """
    low, high, size = values.agg(F.min(name), F.max(name), F.count(name)).first()
    if size < n:
        return None
    while low < high:
        width = -(-(high - low + 1) // 4096)
        parts = (values.where(F.col(name).between(low, high))
                 .groupBy(F.expr(f"({name} - {low}L) div {width}L").alias("part")).count().collect())
        for part, held in sorted(parts):
            if held >= n:
                break
            n -= held
        low, high = low + part * width, min(high, low + (part + 1) * width - 1)
    return low


def cap_rows(reviews: DataFrame, n: int = 999_999) -> DataFrame:
    """The ``n`` (at least one) reviews with the smallest ``seq``, whatever their content.

    The cut is a filter on ``seq`` that reaches the scan; no rows are sorted or moved.
    """
    rows = reviews.select("seq", "customer_id", "product_id", "star_rating")
    last = nth_smallest(rows, "seq", n)
    return rows if last is None else rows.where(F.col("seq") <= last)
