"""Vector maths for the two-tower model.

Dot products of two array columns stay in the JVM (``zip_with`` and
``aggregate``). Matrix products against the small dense layers run on Arrow
batches with NumPy inside ``mapInArrow``: the weights travel with the task
closure (they are ``k x k``), the factor rows are streamed batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revrec.session import ship_package


def dot(a: Column, b: Column) -> Column:
    """Sum of the element-wise product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def list_to_matrix(values: pa.Array, width: int) -> np.ndarray:
    """A list<double> Arrow array of equal-length rows as an (n, width) matrix."""
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), width) if width else np.zeros((len(values), 0))


def matrix_to_list(matrix: np.ndarray) -> pa.Array:
    n, width = matrix.shape
    offsets = pa.array(np.arange(0, n * width + 1, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1), type=pa.float64()))


def affine_relu(factors: DataFrame, weights: np.ndarray, bias: np.ndarray,
                key: str = "idx", vec: str = "vec") -> DataFrame:
    """``relu(W x + b)`` for every row's vector ``x``: (key, vec) in, (key, vec) out."""
    ship_package(factors.sparkSession)
    w = np.ascontiguousarray(weights, dtype=np.float64)
    b = np.asarray(bias, dtype=np.float64)
    width = w.shape[1]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = list_to_matrix(batch.column(vec), width)
            y = np.maximum(x @ w.T + b, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(key), matrix_to_list(y)], names=[key, vec])

    key_type = factors.schema[key].dataType.simpleString()
    return factors.select(key, vec).mapInArrow(apply, f"{key} {key_type}, {vec} array<double>")
