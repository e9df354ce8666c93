"""Repeatable train/test splits and mini-batch assignment.

The exact split puts the ``ceil(test_size * n)`` rows with the lowest md5 of
``'<seed>:<seq>'`` in the test set. Rather than ranking every row, the k-th
smallest hash is found by descending a histogram of hash prefixes: each level
counts rows per next three hex digits (at most 4096 groups, pre-aggregated on
the map side), so only that small histogram reaches the driver. The split
itself is then a plain filter on the row's own hash, with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.functions.hashing import md5_key
from revrec.operators.dense_rank import dense_positions
from revrec.session import materialize

_DIGITS = 3  # hex digits per histogram level: at most 16**3 groups per level
_HASH_LEN = 32


def split_hash(seed: int):
    return md5_key(F.lit(seed), F.col("seq"))


def test_prefix_bound(hashes: DataFrame, need: int) -> tuple[int, str]:
    """Find (L, P) so that exactly ``need`` rows satisfy ``substr(h, 1, L) <= P``.

    ``hashes`` has one string column ``h`` of fixed-length lower-case hex values.
    """
    if need <= 0:
        return 0, ""
    prefix = ""
    while True:
        level = len(prefix) + _DIGITS
        if len(prefix) >= _HASH_LEN:
            raise ValueError("two rows share one split hash; seq must be unique")
        scope = hashes if not prefix else hashes.where(F.col("h").startswith(prefix))
        hist = (scope.groupBy(F.substring("h", len(prefix) + 1, _DIGITS).alias("digits"))
                .count().collect())  # at most 16**3 rows
        running = 0
        for row in sorted(hist, key=lambda r: r["digits"]):
            if running + row["count"] >= need:
                candidate = prefix + row["digits"]
                if running + row["count"] == need:
                    return len(candidate), candidate
                need -= running
                prefix = candidate
                break
            running += row["count"]
        else:
            raise ValueError("fewer rows than requested test rows")
        if level >= _HASH_LEN:
            raise ValueError("two rows share one split hash; seq must be unique")


def split_train_test(rows: DataFrame, test_size: float = 0.2, seed: int = 0) -> DataFrame:
    """Add ``split`` ('test'/'train'): exactly ``ceil(test_size * n)`` test rows."""
    hashed = materialize(rows.withColumn("_h", split_hash(seed)))
    n = hashed.count()
    need = math.ceil(test_size * n)
    length, bound = test_prefix_bound(hashed.select(F.col("_h").alias("h")), need)
    is_test = F.substring("_h", 1, length) <= F.lit(bound) if length else F.lit(False)
    return hashed.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h")


def split_train_test_by_hash(rows: DataFrame, seed: int = 0, bound: str = "33333333") -> DataFrame:
    """Add ``split`` by a hash threshold (about 20% test for the default bound)."""
    return rows.withColumn(
        "split", F.when(split_hash(seed) < F.lit(bound), "test").otherwise("train"))


def assign_batches(train: DataFrame, batch_size: int = 1024, epochs: int = 2,
                   seed: int = 0) -> DataFrame:
    """(epoch, seq, batch_id): a fresh seeded shuffle per epoch, cut into batches.

    Epochs are concatenated, so the remainder of one epoch opens the first
    batch of the next and every batch but the last is full.
    """
    per_epoch = train.select(
        "seq", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    keyed = per_epoch.withColumn("_h", md5_key(F.lit(seed), F.col("epoch"), F.col("seq")))
    ranked = dense_positions(keyed, [F.asc("epoch"), F.asc("_h"), F.asc("seq")], "pos")
    return ranked.select(F.col("epoch").cast("int").alias("epoch"), "seq",
                         F.floor(F.col("pos") / F.lit(batch_size)).cast("long").alias("batch_id"))
