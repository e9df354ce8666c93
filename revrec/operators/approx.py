"""Approximate heavy hitters with mergeable Misra-Gries summaries.

Each partition keeps at most ``counters`` candidate keys (Arrow batches are
counted with vectorised ``value_counts`` and pruned by the Misra-Gries rule),
so a task's memory is bounded whatever the input size. Partition summaries
are merged by summing counters per key. Every estimate is a lower bound of
the true count and undercounts by at most ``N / (counters + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.operators.profile import ranked_top
from revrec.session import ship_package


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries step: subtract the (counters+1)-th largest count, keep the largest.

    Keys that tie at the cut may stay with estimate 0, so even counts still give keys.
    """
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    return (counts - cut).clip(lower=0).nlargest(counters)


def _summaries(key: str, counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            batch_counts = batch[key].value_counts(dropna=True)
            summary = _prune(summary.add(batch_counts, fill_value=0).astype("int64"), counters)
        if len(summary):
            yield pd.DataFrame({key: summary.index.astype(str), "estimate": summary.values})
    return summarise


def heavy_hitters(df: DataFrame, key: str, counters: int = 2000) -> DataFrame:
    """(key, estimate) for candidate frequent non-null values of a string column."""
    ship_package(df.sparkSession)
    summaries = df.select(key).where(F.col(key).isNotNull()).mapInPandas(
        _summaries(key, counters), f"{key} string, estimate long")
    return summaries.groupBy(key).agg(F.sum("estimate").alias("estimate"))


def approx_top_products(reviews: DataFrame, k: int = 50, counters: int = 2000) -> DataFrame:
    """The ``k`` most reviewed products by Misra-Gries estimate, ties by product_id."""
    estimates = heavy_hitters(reviews, "product_id", counters)
    return ranked_top(estimates, k, [F.desc("estimate"), F.asc("product_id")]) \
        .select("rank", "product_id", F.col("estimate").alias("review_count"))
