"""Text quality from kernel ridge regression on document statistics.

A text is described by a few statistics: how long it is, which kinds of
characters it has, and how much its words and lines repeat. Random Fourier
features (Rahimi and Recht, NIPS 2007) of the standardised statistics stand in
for a Gaussian kernel, so the ridge fit needs only sums over the labelled rows.
Isotonic regression of the scores on the labels then turns them into
probabilities; every labelled row is scored for that without its own fold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.llm.documents import map_texts, stored

# Characters by kind; everything beyond ASCII counts as a letter.
KINDS = ("letters", "capitals", "digits", "blanks", "stops", "signs")
KIND_OF = np.array([3 if chr(c).isspace() or c < 32 else 2 if chr(c).isdigit() else 1 if chr(c).isupper()
                    else 0 if chr(c).isalpha() else 4 if chr(c) in ".,;:!?'\"()-" else 5 for c in range(128)] + [0])
STATISTICS = (*KINDS, "log_characters", "log_words", "word_length", "longest_word", "distinct_words", "commonest_word",
              "repeated_neighbours", "wordless", "distinct_lines", "line_length")

SCORE_BINS = 2000  # calibration sees scores to a two-thousandth of their range
LOWEST, HIGHEST = -0.5, 1.5


def statistics(text: str) -> list[float]:
    """The numbers named in STATISTICS; zeros for an empty text."""
    if not text:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.bincount(KIND_OF[np.minimum(codes, 128)], minlength=len(KINDS)) / len(codes)
    words, lines = text.split(), [line for line in text.split("\n") if line]
    count, counts = max(1, len(words)), Counter(words)
    lengths = [len(word) for word in words] or [0]
    return [*kinds.tolist(), np.log1p(len(codes)), np.log1p(len(words)), sum(lengths) / count, np.log1p(max(lengths)),
            len(counts) / count, max(counts.values(), default=0) / count,
            sum(a == b for a, b in zip(words, words[1:])) / count,
            sum(times for word, times in counts.items() if not any(map(str.isalnum, word))) / count,
            len(set(lines)) / max(1, len(lines)), np.log1p(len(codes) / max(1, len(lines)))]


def document_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``statistics`` (array<double>) of each whole text to the columns in ``keep``."""
    return map_texts(docs, lambda: lambda texts: [[statistics(text) for text in texts]],
                     "statistics array<double>", keep)


@dataclass
class QualityModel:
    """A kernel ridge fit and its calibration; ``folds`` holds one fit without each fold."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    folds: np.ndarray | None = None
    scores: np.ndarray = field(default_factory=lambda: np.array([0.0]))
    chances: np.ndarray = field(default_factory=lambda: np.array([0.5]))

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a constant."""
        scaled = np.clip((rows - self.mean) / self.deviation, -5, 5)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.features(rows) @ self.weights, self.scores, self.chances)


def read_rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def normal_equations(labelled: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of feature products, and of features times label, for each fold.

    Partitions are summed inside their task, row by row of the matrix across them.
    """
    size = len(model.phases) + 1

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            features, labels = model.features(read_rows(batch)), batch.column("quality").to_numpy()
            folds = batch.column("fold").to_numpy()
            for fold in np.unique(folds):
                part = features[folds == fold]
                total = part.T @ np.column_stack([part, labels[folds == fold]])
                sums[int(fold)] = sums.get(int(fold), 0) + total
        for fold, total in sums.items():
            yield pa.RecordBatch.from_pydict({
                "fold": pa.array([fold] * size, pa.int32()), "place": pa.array(range(size), pa.int32()),
                "sums": pa.array(list(total), pa.list_(pa.float64()))})

    parts = labelled.mapInArrow(add_up, "fold int, place int, sums array<double>")
    summed = parts.groupBy("fold", "place").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
    rows = summed.select("fold", "place", vector_to_array("sums").alias("sums")).collect()  # folds x features
    totals = np.zeros((max(row["fold"] for row in rows) + 1, size, size + 1))
    for row in rows:
        totals[row["fold"], row["place"]] = row["sums"]
    return totals[:, :, :-1], totals[:, :, -1]


def increasing(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest values that never fall (pool adjacent violators)."""
    blocks: list[list[float]] = []  # mean, weight, entries
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, weight, entries = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += entries
    return np.repeat([block[0] for block in blocks], [int(block[2]) for block in blocks])


def calibrate(labelled: DataFrame, model: QualityModel) -> None:
    """Fit the chance of label 1 at each score, from scores of models that did not see the row."""
    def out_of_fold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, folds = model.features(read_rows(batch)), batch.column("fold").to_numpy()
            scores = np.einsum("ij,ij->i", features, model.folds[folds])
            place = np.clip((scores - LOWEST) / (HIGHEST - LOWEST) * SCORE_BINS, 0, SCORE_BINS - 1)
            yield pa.RecordBatch.from_pydict({"bin": pa.array(place.astype(np.int32)), "quality": batch.column("quality")})

    bins = (labelled.mapInArrow(out_of_fold, "bin int, quality int").groupBy("bin")
            .agg(F.count("*").alias("rows"), F.sum("quality").alias("good")).orderBy("bin").collect())  # SCORE_BINS at most
    rows = np.array([row["rows"] for row in bins], dtype=float)
    chances = increasing(np.array([row["good"] for row in bins]) / rows, rows)
    model.scores = LOWEST + (np.array([row["bin"] for row in bins]) + 0.5) * (HIGHEST - LOWEST) / SCORE_BINS
    model.chances = chances


def train(described: DataFrame, labels: DataFrame, features: int = 256, folds: int = 4, penalty: float = 1e-3,
          width: float = 4.0, seed: int = 0) -> QualityModel:
    """Learn from all rows of ``described`` (doc_id, statistics) that ``labels`` (doc_id, quality) marks 0 or 1.

    ``width`` is the kernel's standard deviation, in standardised statistics, and
    ``penalty`` the ridge penalty per labelled row. A document labelled both ways
    counts both ways. Without labelled documents every text scores 0.5.
    """
    size = len(STATISTICS)
    marks = (labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
             .dropDuplicates())
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(folds)).cast("int")
    labelled = stored(described.join(marks, "doc_id").select("statistics", "quality", fold.alias("fold")), "quality")
    random = np.random.default_rng(seed)
    model = QualityModel(np.zeros(size), np.ones(size), random.normal(0, 1 / width, (size, features)),
                         random.uniform(0, 2 * np.pi, features), np.zeros(features + 1))
    if labelled.isEmpty():
        return model
    vector = array_to_vector("statistics")
    spread = labelled.agg(Summarizer.mean(vector).alias("mean"), Summarizer.std(vector).alias("deviation")).first()
    model.mean = spread["mean"].toArray()
    model.deviation = np.where(spread["deviation"].toArray() > 1e-9, spread["deviation"].toArray(), 1.0)
    products, targets = normal_equations(labelled, model)

    def solve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ridge = np.full(features + 1, penalty * max(1.0, left[-1, -1]))
        ridge[-1] = 1e-9  # the constant is not held back
        return np.linalg.solve(left + np.diag(ridge), right)

    whole = products.sum(axis=0), targets.sum(axis=0)
    model.weights = solve(*whole)
    model.folds = np.array([solve(whole[0] - left, whole[1] - right) for left, right in zip(products, targets)])
    calibrate(labelled, model)
    model.folds = None
    return model


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score from 0 to 1, predicted: 1 from 0.5 on) for each row of ``described``."""
    doc_id = described.schema["doc_id"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probabilities(read_rows(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return described.select("doc_id", "statistics").mapInArrow(
        score, f"doc_id {doc_id.dataType.simpleString()}, score double, predicted int")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text (doc_id, text) with a model learned from ``labels`` (doc_id, quality).

    Texts are read once: their statistics are stored, and both training and
    scoring use these. Null and empty texts are scored as texts of length zero,
    and repeated rows give a row each.
    """
    described = stored(document_statistics(docs), "statistics")
    return score_quality(described, train(described, labels))
