"""Repeatable pseudo-random values from stable keys.

``rand()`` depends on how rows are partitioned; hashing a stable key does not,
so splits, shuffles and initial weights are the same on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def md5_key(*parts: Column) -> Column:
    """Lower-case hex md5 of the parts, as decimal text joined by ':' (e.g. '0:17')."""
    return F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))


def uniform01(*parts: Column) -> Column:
    """A uniform double in [0, 1) from a 64-bit hash of the parts."""
    return (F.xxhash64(*parts).bitwiseAND(F.lit(_MANTISSA)).cast("double")
            / F.lit(float(1 << 53)))
