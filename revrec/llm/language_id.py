"""Language identification in two steps: first the family, then the language.

Texts are described by the relative frequencies of their hashed three-byte
sequences. One linear support vector machine separates each pair of families,
and one each pair of languages within a family; votes decide. All machines are
trained in parallel, each from a bounded sample. A text's margin is a mean of
looked-up weights, so no feature vectors are built when predicting.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revrec.llm.documents import map_texts, stored

# Language families by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}

BUCKETS = 8192
LETTER = regex.compile(r"\p{L}")
MODEL_COLUMNS = "first string, second string, within_family boolean, weights array<double>, bias double"


def family(language: str) -> str:
    return FAMILY_OF.get(language, language)


def sequence_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of all texts in a row, and where each text's begin.

    Two spaces around every text keep its sequences free of its neighbours.
    """
    coded = [b"  " + text.lower().encode() + b"  " for text in texts]
    data = np.frombuffer(b"".join([*coded, b"  "]), dtype=np.uint8).astype(np.uint32)
    joined = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    lengths = np.array([len(text) for text in coded])
    return (joined * np.uint32(2654435761)) >> np.uint32(19), np.cumsum(lengths) - lengths


def frequencies(texts: list[str]) -> np.ndarray:
    """Relative bucket frequencies, a row for each text."""
    buckets, starts = sequence_buckets(texts)
    ends = np.append(starts[1:], len(buckets))
    return np.stack([np.bincount(buckets[a:b], minlength=BUCKETS) / max(1, b - a)
                     for a, b in zip(starts, ends)]).astype(np.float32)


def fit_machine(rows: np.ndarray, signs: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss."""
    scale = 1 / (np.sqrt((rows ** 2).mean(axis=0)) + 1e-4)
    rows = (rows * scale).astype(np.float32)
    balance = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    rate = np.float32(1 / (2 * float((balance * (rows ** 2).sum(axis=1)).sum()) + 2 + penalty))
    weights, bias = np.zeros(rows.shape[1], np.float32), 0.0
    ahead, ahead_bias = weights, bias
    for step in range(steps):  # accelerated gradient descent
        missing = np.maximum(0, 1 - signs * (rows @ ahead + ahead_bias))
        pull = (-2 * balance * signs * missing).astype(np.float32)
        new = ahead - rate * (rows.T @ pull + np.float32(penalty) * ahead)
        new_bias = ahead_bias - rate * pull.sum()
        push = np.float32(step / (step + 3))
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return (weights * scale).astype(float), float(bias)


def machines(languages: list[str]) -> list[tuple[str, str, bool]]:
    """The pairs to separate: families, then languages within each family."""
    families = sorted({family(language) for language in languages})
    return ([(a, b, False) for a, b in combinations(families, 2)]
            + [(a, b, True) for a, b in combinations(sorted(languages), 2) if family(a) == family(b)])


@dataclass
class LanguageModel:
    """The languages known, and the machines that separate them."""

    languages: list[str]
    machines: list[tuple[str, str, bool, list[float], float]]


def train(labelled: DataFrame, most_per_language: int = 800) -> LanguageModel:
    """Fit every machine from rows with ``doc_id``, ``text`` and ``lang``.

    Each language gives at most ``most_per_language`` texts, chosen by the hash of
    their ids, and a family's machine sees an equal share of them for each of its languages.
    Rows without language or letter teach nothing. With fewer than two languages
    there are no machines.
    """
    spark = labelled.sparkSession
    ids = labelled.where("lang IS NOT NULL").select(
        "doc_id", "lang", F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("draw"))
    # About four times the texts wanted are drawn from each language before its ids are put in
    # order, so that a common language never meets in one task.
    sizes = stored(ids.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    drawn = ids.join(sizes, "lang").where(F.col("draw") / 2.0 ** 63 * F.col("size") <= 4 * most_per_language)
    order = Window.partitionBy("lang").orderBy("draw", "doc_id")
    # Ids are chosen first: stored, they are known to be few, and no text is shuffled to meet them.
    chosen = stored(drawn.select("doc_id", "lang", F.row_number().over(order).alias("place"))
                    .where(F.col("place") <= most_per_language), "language-sample")
    sample = stored(labelled.select("doc_id", "text").where(F.col("text").rlike(r"\p{L}")).join(chosen, "doc_id"),
                    "languages")
    languages = sorted(row["lang"] for row in sample.select("lang").distinct().collect())
    members: dict[str, int] = {}
    for language in languages:
        members[family(language)] = members.get(family(language), 0) + 1
    tasks = []
    for number, (first, second, within) in enumerate(machines(languages)):
        for language in languages:
            side = language if within else family(language)
            if side in (first, second):
                share = most_per_language if within else -(-most_per_language // members[side])
                tasks.append((number, first, second, within, language, 1 if side == first else -1, share))
    if not tasks:
        return LanguageModel(languages, [])
    plan = spark.createDataFrame(tasks, "machine int, first string, second string, within_family boolean, "
                                        "lang string, sign int, share int")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        weights, bias = fit_machine(frequencies(list(rows["text"])), rows["sign"].to_numpy())
        return pd.DataFrame({"first": [rows["first"].iloc[0]], "second": [rows["second"].iloc[0]],
                             "within_family": [bool(rows["within_family"].iloc[0])], "weights": [weights], "bias": [bias]})

    examples = sample.join(F.broadcast(plan), "lang").where(F.col("place") <= F.col("share"))
    fitted = examples.groupBy("machine").applyInPandas(fit, MODEL_COLUMNS).collect()
    return LanguageModel(languages, [tuple(row) for row in fitted])


def vote(margins: np.ndarray, pairs: list[tuple[int, int, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """The class that wins most pairs (summed margins settle ties), and its smallest margin."""
    votes = np.zeros((len(margins), classes))
    for k, a, b in pairs:
        squashed = np.tanh(margins[:, k]) / (2 * len(pairs) + 2)
        votes[:, a] += (margins[:, k] >= 0) + squashed
        votes[:, b] += (margins[:, k] < 0) - squashed
    winner = votes.argmax(axis=1)
    least = np.full(len(margins), np.inf)
    for k, a, b in pairs:
        own = np.where(winner == a, margins[:, k], np.where(winner == b, -margins[:, k], np.inf))
        least = np.minimum(least, own)
    return winner, least


class Identifier:
    """Predicts languages with trained machines."""

    def __init__(self, model: LanguageModel):
        self.weights = [np.array(row[3], dtype=np.float32) for row in model.machines]
        self.bias = [row[4] for row in model.machines]
        self.families = sorted({family(language) for language in model.languages})
        self.between = self.pairs(model, self.families, False)
        self.within = {}
        for name in self.families:
            own = [language for language in model.languages if family(language) == name]
            self.within[name] = own, self.pairs(model, own, True)

    @staticmethod
    def pairs(model: LanguageModel, names: list[str], within: bool) -> list[tuple[int, int, int]]:
        """Machine, first and second class for the machines between ``names``."""
        return [(k, names.index(row[0]), names.index(row[1])) for k, row in enumerate(model.machines)
                if row[2] == within and row[0] in names]

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and confidence (0 to 1) of texts that have a letter each."""
        buckets, starts = sequence_buckets(texts)
        lengths = np.diff(np.append(starts, len(buckets)))
        margins = np.zeros((len(texts), len(self.weights)))
        for k, (weights, bias) in enumerate(zip(self.weights, self.bias)):
            margins[:, k] = np.add.reduceat(weights[buckets], starts, dtype=np.float64) / lengths + bias
        chosen, least = vote(margins, self.between, len(self.families))
        languages = np.empty(len(texts), dtype=object)
        for number, name in enumerate(self.families):
            rows = np.flatnonzero(chosen == number)
            own, pairs = self.within[name]
            winner, smallest = vote(margins[rows], pairs, len(own))
            languages[rows] = np.array(own, dtype=object)[winner]
            least[rows] = np.minimum(least[rows], smallest)
        return list(languages), list(1 / (1 + np.exp(-3 * np.clip(least, -20, 20))))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add lang_pred and score to the columns in ``keep``, for each whole text.

    A text that is null or has no letter gets ``und`` and score 0, and so do all
    texts if the model knows no language.
    """
    def prepare():
        identifier = Identifier(model) if model.languages else None

        def identify(texts: list[str]):
            known = [i for i, text in enumerate(texts) if identifier and LETTER.search(text)]
            languages, scores = ["und"] * len(texts), [0.0] * len(texts)
            if known:
                for i, language, score in zip(known, *identifier.predict([texts[i] for i in known])):
                    languages[i], scores[i] = language, score
            return languages, scores
        return identify

    return map_texts(docs, prepare, "lang_pred string, score double", keep)
