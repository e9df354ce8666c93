"""Training-time dropout on tower vectors, repeatable for a seed and step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revrec.functions.hashing import uniform01


def dropout(vec: Column, p: float, seed: int, step: int, row_key: Column, side: Column) -> Column:
    """Zero each component with probability ``p``; scale the others by 1 / (1 - p).

    The mask of component j is a hash of (seed, step, row, side, j), so masks
    differ between rows, sides and steps and repeat exactly for the same ones.
    """
    scale = 1.0 / (1.0 - p)
    return F.transform(vec, lambda x, j: F.when(
        uniform01(F.lit(seed), F.lit(step), row_key, side, j) >= F.lit(p), x * F.lit(scale))
        .otherwise(F.lit(0.0)))


def dropout_vectors(rows: DataFrame, p: float = 0.5, seed: int = 0, step: int = 0) -> DataFrame:
    """(seq, side, vec) in, the same with dropped-out vectors out."""
    return rows.select("seq", "side",
                       dropout(F.col("vec"), p, seed, step, F.col("seq"), F.col("side")).alias("vec"))
