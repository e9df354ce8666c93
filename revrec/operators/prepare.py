"""Rating preparation: long-tail filter, dense numbering and one repeatable split.

``prepare_ratings`` stores the kept rows once, and the joined and split rows
when they are first used, so every later step (the training rows, the
dictionaries, the evaluation) reuses the same split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.operators.indexing import attach_indexes, customer_index, product_index
from revrec.operators.longtail import filter_long_tail
from revrec.operators.split import split_train_test
from revrec.session import materialize


@dataclass
class PreparedRatings:
    """Kept rows with their numbers and split, and both id dictionaries.

    A job that needs only the dictionaries never joins or splits the rows.
    """

    kept: DataFrame        # seq, customer_id, product_id, star_rating, product_title
    customers: DataFrame   # customer_id, user, review_count
    products: DataFrame    # product_id, item, review_count
    test_size: float
    seed: int

    @cached_property
    def rows(self) -> DataFrame:
        """The kept rows with user, item and split."""
        indexed = attach_indexes(self.kept, self.customers, self.products)
        return split_train_test(indexed, self.test_size, self.seed)

    def triples(self) -> DataFrame:
        return rating_triples(self.rows)


def prepare_ratings(reviews: DataFrame, min_customer: int = 5, min_product: int = 10,
                    test_size: float = 0.2, seed: int = 0) -> PreparedRatings:
    kept = materialize(filter_long_tail(reviews, min_customer, min_product))
    return PreparedRatings(kept, customer_index(kept), product_index(kept), test_size, seed)


def rating_triples(rows: DataFrame) -> DataFrame:
    """Numeric (user, item, rating) rows; rows without a rating are left out."""
    return (rows.where(F.col("star_rating").isNotNull())
            .select("seq", "user", "item", F.col("star_rating").cast("double").alias("star_rating"),
                    "split"))


def cold_test_entities(triples: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Users and items with test rows but no train rows."""
    def side(idx: str, name: str, ids: DataFrame, id_col: str) -> DataFrame:
        per = (triples.groupBy(idx)
               .agg(F.count_if(F.col("split") == "test").alias("test_rows"),
                    F.count_if(F.col("split") == "train").alias("train_rows"))
               .where((F.col("test_rows") > 0) & (F.col("train_rows") == 0)))
        return (per.join(ids.select(id_col, idx), idx)
                .select(F.lit(name).alias("side"), F.col(idx).alias("idx"),
                        F.col(id_col).cast("string").alias("id"), "test_rows"))
    return side("user", "user", customers, "customer_id").unionByName(
        side("item", "item", products, "product_id"))


def mean_baseline_mse(triples: DataFrame) -> DataFrame:
    """Error of predicting the mean training rating, in one aggregate.

    The squared error around the train mean m is expanded as
    sum(r^2) - 2 m sum(r) + n m^2 over the test rows, so no second pass is needed.
    """
    r = F.col("star_rating")
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    sums = triples.agg(
        F.sum(F.when(is_train, r)).alias("s1_train"), F.count_if(is_train).alias("n_train"),
        F.sum(F.when(is_test, r)).alias("s1_test"), F.sum(F.when(is_test, r * r)).alias("s2_test"),
        F.count_if(is_test).alias("n_test"),
        F.avg(r).alias("all_mean"), F.var_pop(r).alias("all_mse"))
    m = F.col("s1_train") / F.col("n_train")
    test_mse = (F.col("s2_test") - 2 * m * F.col("s1_test") + F.col("n_test") * m * m) / F.col("n_test")
    return sums.select(m.alias("train_mean"), test_mse.alias("test_mse"), "all_mean", "all_mse")
