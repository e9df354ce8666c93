"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied into a covariance matrix. Each step
takes Xv and then X'u, and as every left vector is X times some coefficients,
both products and all projections that reorthogonalisation needs come from one
pass over the rows, from which each partition returns a few sums. The singular
values of the small bidiagonal matrix give the components.

There is one step for every dimension: embeddings often have a flat spectrum,
of which a shorter run gets all but the first components wrong, and only a
complete run finds repeated singular values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revrec.llm.documents import stored
from revrec.session import ship_package

SCALE, OFFSET = 64, 1_000_000  # an entry c becomes the whole number floor(64 c) + 1000000
LARGEST = 2.0 ** 40  # entries beyond this have no place on that scale
NO_VARIANCE = 1e-9  # singular values below this share of the largest are rounding errors


@dataclass
class Whitening:
    """``components`` holds a column for each component of positive variance, largest first."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.rows, self.sums) @ self.components / np.sqrt(self.variances)


def whole_numbers(embedding: Column) -> Column:
    """Entries on the integer scale, or null for a vector that can't be used."""
    usable = F.forall(embedding, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))  # not so for NaN
    return F.when(usable & (F.size(embedding) > 0),
                  F.transform(embedding, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET))


def read_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def centred(vectors: np.ndarray, rows: int, sums: list[int]) -> np.ndarray:
    """Vectors minus the mean, whose whole part is taken off before rounding can matter."""
    whole = np.array([total // rows for total in sums])
    rest = np.array([total % rows / rows for total in sums])
    return (vectors - whole) - rest


def add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """Sum ``measure`` of all batches; every task sends one row."""
    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                part = measure(read_vectors(batch))
                sums = part if sums is None else sums + part
        if sums is not None:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tolist()])})

    rows = vectors.mapInArrow(total, f"sums array<{kind}>").collect()
    return [sum(column) for column in zip(*(row["sums"] for row in rows))]


def bidiagonalise(products: Callable, dimensions: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, and its right singular vectors as columns.

    ``products(w, W)`` returns the squared length of p = Xw, (XW)'p and X'p.
    """
    random = np.random.default_rng(seed)

    def away_from(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        for _ in range(2):  # the second time removes what rounding left
            for other in others:
                vector = vector - other * (other @ vector)
        return vector

    def fresh(others: list[np.ndarray]) -> np.ndarray:
        vector = away_from(random.normal(size=dimensions), others)
        return vector / np.linalg.norm(vector)

    right, left = [fresh([])], np.zeros((dimensions, 0))  # left vectors are X times these columns
    back = np.zeros((dimensions, 0))  # X' times the left vectors
    shape = np.zeros((dimensions, dimensions))
    largest = 0.0
    for step in range(dimensions):
        v = right[-1]
        course = v - shape[step - 1, step] * left[:, -1] if step else v
        length, along, returned = products(course, left)
        while step:
            remaining = length - along @ along
            course, returned = course - left @ along, returned - back @ along
            if remaining > 0.5 * length or remaining <= (NO_VARIANCE * largest) ** 2:
                length = max(0.0, remaining)
                break
            length, along, returned = products(course, left)  # rounding left something: project again
        size = float(np.sqrt(length))
        largest = max(largest, size)
        if size <= NO_VARIANCE * largest:  # Xv adds no new direction
            size, course, returned = 0.0, np.zeros(dimensions), np.zeros(dimensions)
        else:
            course, returned = course / size, returned / size
        shape[step, step] = size
        left, back = np.column_stack([left, course]), np.column_stack([back, returned])
        if step + 1 < dimensions:
            following = away_from(returned - size * v, right)
            link = float(np.linalg.norm(following))
            largest = max(largest, link)
            if link <= NO_VARIANCE * largest:  # all of this part of the space is found: start another
                link, following = 0.0, fresh(right)
            else:
                following = following / link
            shape[step, step + 1] = link
            right.append(following)
    _, values, turned = np.linalg.svd(shape)
    return values, np.column_stack(right) @ turned.T


def fit(vectors: DataFrame, most_components: int = 16) -> Whitening | None:
    """Components of the distinct vectors in column ``x`` (array<bigint>); None without any."""
    distinct = stored(vectors.select("x").distinct(), "whitening")
    counted = add_up(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "bigint")
    if not counted:
        return None
    *sums, rows = counted

    def multiply(x: np.ndarray, course: np.ndarray, left: np.ndarray) -> np.ndarray:
        x = centred(x, rows, sums)
        p = x @ course
        return np.concatenate([[p @ p], (x @ left).T @ p, x.T @ p])

    def products(course: np.ndarray, left: np.ndarray):
        found = np.array(add_up(distinct, partial(multiply, course=course, left=left)))
        return found[0], found[1:1 + left.shape[1]], found[1 + left.shape[1]:]

    values, components = bidiagonalise(products, len(sums))
    some = (values > NO_VARIANCE * max(values[0], 1e-300)) & (values > 0)
    kept = np.flatnonzero(some)[:most_components]
    variances = values ** 2 / rows
    model = Whitening(rows, sums, components[:, kept], variances[kept], float(variances.sum()))
    if len(kept):
        spread = np.array(add_up(distinct, lambda x: (lambda w: (w.T @ w).ravel())(model.project(x)))) / rows
        model.identity_error = float(np.abs(spread.reshape(len(kept), -1) - np.eye(len(kept))).max())
    return model


def whiten(embeddings: DataFrame, most_components: int = 16) -> DataFrame:
    """Whitened coordinates of every vector (vec_id, embedding), one row per component.

    Returns vec_id, component (from 1), n, deviation, whitened, explained and
    identity_error. The components are those of the distinct vectors on an integer
    scale (SCALE, OFFSET), of which there are ``n``; ``deviation`` is a vector's
    squared distance from their mean, times n squared, or null beyond 64 bits.

    Left out are vectors that are null, empty, or hold null, non-finite or enormous
    entries, and those whose length is not the commonest one. Components without
    variance have no rows, so there are none at all if all vectors are equal.
    Repeated rows give rows each. Further columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    scaled = embeddings.select("vec_id", whole_numbers(F.col("embedding")).alias("x")).where(F.col("x").isNotNull())
    lengths = scaled.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is not None:
        scaled = scaled.where(F.size("x") == lengths["size"])
    model = fit(scaled, most_components)
    kind = embeddings.schema["vec_id"].dataType.simpleString()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = model.variances.size if model else 0
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = read_vectors(batch)
            off = x * model.rows - np.array(model.sums)
            rough = (off.astype(float) ** 2).sum(axis=1)
            deviation = pa.array((off * off).sum(axis=1), mask=rough >= 2.0 ** 63)
            every = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(every), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(every), model.rows)), deviation.take(every), pa.array(model.project(x).ravel()),
                pa.array(np.tile(model.variances / model.total_variance, len(x))),
                pa.array(np.full(len(every), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return scaled.mapInArrow(rows, f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, "
                                   "explained double, identity_error double")
