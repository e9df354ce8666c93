"""Toxicity scores from a counterfactually regularised classifier.

A logistic classifier reads which words a text holds. In training, every
labelled text that mentions a group is paired with copies that mention another
group of the same kind instead, and differences between the scores of a pair
are penalised. Mentioning a group then says little about toxicity by itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.llm.documents import map_texts, stored

# Words for groups of people, by what they tell apart; one may stand for another of its row.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "transgender"),
    ("woman", "man", "girl", "boy"),
    ("gay", "lesbian", "bisexual", "straight", "queer"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "old", "young"),
)
ROW_OF = {term: row for row in IDENTITY_TERMS for term in row}

WORD = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityModel:
    """Weight of each known word, and the score's bias, in log odds."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        present = self.weights.keys() & set(WORD.findall(text.lower()))
        total = self.bias + sum(self.weights[word] for word in sorted(present))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def choose_words(texts: DataFrame, least_texts: int) -> list[str]:
    """All words whose presence tells something about the label, by their chi-square statistic."""
    totals = texts.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).first()
    n, t = totals["n"], totals["t"]
    held = (texts.select(F.explode("words").alias("word"), "toxic").groupBy("word")
            .agg(F.count("*").alias("texts"), F.sum("toxic").alias("bad"))
            .where(F.col("texts") >= least_texts))
    off = F.col("bad") - F.col("texts") * t / n
    statistic = off * off / (F.col("texts") * (t / n) * (1 - t / n) * (1 - F.col("texts") / n + 1 / n))
    # 10.8 is passed by one word in a thousand that says nothing about the label.
    return [row["word"] for row in held.where(statistic > 10.8).select("word").collect()]


def fit(rows: list[list[str]], labels: np.ndarray, words: list[str], swap_penalty: float,
        penalty: float = 0.1, steps: int = 400) -> ToxicityModel:
    """Fit word weights on texts given as the known words in them.

    The loss is the logistic loss, plus ``swap_penalty`` times the squared change
    of the log odds when an identity term is swapped, plus a ridge penalty.
    """
    place = {word: k for k, word in enumerate(words)}
    # Texts hold few of the words, so only (text, word) entries are kept.
    lengths = np.array([len(held) for held in rows])
    text = np.repeat(np.arange(len(rows)), lengths)
    word = np.array([place[word] for held in rows for word in held], dtype=np.int64)
    changes = []  # what a swap takes away and puts in, and its weight
    for held in rows:
        for term in set(held) & ROW_OF.keys():
            others = [other for other in ROW_OF[term] if other != term and other not in held]
            changes += [(place[term], place[other], 1 / len(others)) for other in others]
    old, new, share = np.array(changes or [(0, 0, 0.0)]).T
    old, new = old.astype(np.int64), new.astype(np.int64)

    def per_word(values: np.ndarray, places: np.ndarray = word) -> np.ndarray:
        return np.bincount(places, values, len(words))

    weights, bias = np.zeros(len(words)), float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    curvature = 0.25 * (lengths + 1).sum()
    diagonal = 0.25 * per_word((lengths + 1.0)[text]) + 4 * swap_penalty * (per_word(share, old) + per_word(share, new)) + penalty
    momentum = np.zeros(len(words) + 1)
    for step in range(steps):  # gradient steps scaled by a bound on each weight's curvature
        ahead = np.append(weights, bias) + step / (step + 3) * momentum
        totals = np.bincount(text, ahead[word], len(rows)) + ahead[-1]
        off = 1 / (1 + np.exp(-np.clip(totals, -500, 500))) - labels
        change = share * (ahead[old] - ahead[new])
        slope = per_word(off[text]) + 2 * swap_penalty * (per_word(change, old) - per_word(change, new)) + penalty * ahead[:-1]
        following = np.append(ahead[:-1] - slope / diagonal, ahead[-1] - off.sum() / curvature)
        momentum = following - np.append(weights, bias)
        weights, bias = following[:-1], following[-1]
    return ToxicityModel({word: float(w) for word, w in zip(words, weights)}, float(bias))


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 20_000, least_texts: int = 5,
          swap_penalty: float = 10.0) -> ToxicityModel:
    """Learn from the documents for which ``labels`` (doc_id, toxic) says 0 or 1.

    At most ``most_texts`` labels are used, chosen by the hash of their ids. Every word
    that at least ``least_texts`` of these texts hold and that tells something about the
    label gets a weight. Repeated rows of a document count once. With no labelled
    document, or labels all alike, every text gets the same score.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .dropDuplicates().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_texts))
    # At most ``most_texts`` ids and labels are sent, so no text is shuffled.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = map_texts(sample, lambda: lambda texts: [[sorted(set(WORD.findall(t.lower()))) for t in texts]],
                      "words array<string>", keep=("doc_id", "toxic"))
    texts = stored(found.groupBy("doc_id", "toxic").agg(F.min("words").alias("words")).select("toxic", "words"), "toxicity")
    seen = {row["toxic"] for row in texts.select("toxic").distinct().collect()}
    if seen != {0, 1}:
        return ToxicityModel({}, {(): 0.0, (0,): -5.0, (1,): 5.0}[tuple(seen)])
    words = sorted({*choose_words(texts, least_texts), *ROW_OF})
    known = F.array(*map(F.lit, words))
    rows = sorted(texts.select("toxic", F.array_intersect("words", known).alias("held")).collect())
    return fit([row["held"] for row in rows], np.array([row["toxic"] for row in rows]), words, swap_penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to the columns in ``keep``, for each whole text.

    Null and empty texts get the score of a text without any known word.
    """
    def prepare():
        def score(texts: list[str]):
            scores = [model.score(text) for text in texts]
            return scores, [int(value >= 0.5) for value in scores]
        return score

    return map_texts(docs, prepare, "score double, predicted int", keep)
