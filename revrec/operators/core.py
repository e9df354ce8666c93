"""The dense core of the rating matrix: every customer and product keeps enough reviews.

Rare keys are dropped in rounds. A round looks only at the keys that fell below
their minimum in the one before and takes their reviews off the counts on the
other side; the reviews themselves are neither rewritten nor counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.operators.longtail import filter_long_tail
from revrec.session import materialize


def core_ratings(reviews: DataFrame, min_customer: int = 5, min_product: int = 10) -> DataFrame:
    """The largest set of rows in which all customers and products meet their minimum.

    Adds customer_rows and product_rows, the rows that remain of each.
    """
    rows = materialize(filter_long_tail(reviews, min_customer, min_product)
                       .select("seq", "customer_id", "product_id", "star_rating"))
    links = materialize(rows.groupBy("customer_id", "product_id").agg(F.count("*").alias("n")))
    least = {"customer_id": min_customer, "product_id": min_product}
    left = {key: materialize(links.groupBy(key).agg(F.sum("n").alias("n"))) for key in least}
    rare = {key: materialize(left[key].where(F.col("n") < least[key]).select(key)) for key in least}
    while not all(keys.isEmpty() for keys in rare.values()):
        lost = {other: links.join(rare[key], key, "left_semi").groupBy(other).agg(F.sum("n").alias("lost"))
                for key, other in (("customer_id", "product_id"), ("product_id", "customer_id"))}
        for key in least:
            counted = materialize(left[key].join(rare[key], key, "left_anti").join(lost[key], key, "left")
                                  .select(key, (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n")))
            left[key], rare[key] = counted, materialize(counted.where(F.col("n") < least[key]).select(key))
    return (rows.join(left["customer_id"].withColumnRenamed("n", "customer_rows"), "customer_id")
            .join(left["product_id"].withColumnRenamed("n", "product_rows"), "product_id")
            .select("seq", "customer_id", "product_id", "star_rating", "customer_rows", "product_rows"))
