"""Find training documents that hold benchmark items, also in edited form.

Runs of five words of the test items are looked up in every document. A passage
and an item that share any run are compared by Smith-Waterman alignment of their
words, which tolerates changed, added and missing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revrec.llm.documents import map_texts, stored
from revrec.session import ship_package

RUN_WORDS = 5
FILTER_BITS = 20  # the documents' scan looks runs up in a bitmap of 2^20 places
MATCH, MISMATCH, GAP = 2.0, -1.0, -1.0

# ASCII without letters and digits becomes a space; other bytes stay.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(PLAIN).split()


class WordCodes(dict):
    """64-bit hashes of words, computed once a word."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


def run_hashes(words: list[bytes], codes: WordCodes) -> np.ndarray:
    """A signed hash for every run of RUN_WORDS words."""
    if len(words) < RUN_WORDS:
        return np.zeros(0, np.int64)
    coded = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    total = np.zeros(len(words) - RUN_WORDS + 1, np.uint64)
    for k in range(RUN_WORDS):
        total = (total ^ coded[k:k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total.view(np.int64)


def item_runs(items: DataFrame) -> DataFrame:
    """item_id, words, and the hashes and places of its runs, for items of five words and more."""
    def prepare():
        codes = WordCodes()

        def read(texts: list[str]):
            words = [plain_words(text) for text in texts]
            return [b" ".join(own).decode() for own in words], [run_hashes(own, codes) for own in words]
        return read

    return map_texts(items, prepare, "words string, runs array<bigint>", keep=("item_id",)).where(F.size("runs") > 0)


def shared_passages(docs: DataFrame, bitmap: np.ndarray, reach: int) -> DataFrame:
    """Passages around runs that the bitmap knows: doc_id, passage (words) and runs (their hashes).

    A passage reaches ``reach`` words beyond its first and last such run, and runs
    further apart than that begin a new passage.
    """
    ship_package(docs.sparkSession)
    shift = np.uint64(64 - FILTER_BITS)

    def prepare():
        codes = WordCodes()

        def search(texts: list[str]):
            if len(codes) > 1_000_000:
                codes.clear()
            passages, runs = [], []
            for text in texts:
                words = plain_words(text)
                hashes = run_hashes(words, codes)
                hits = np.flatnonzero(bitmap[hashes.view(np.uint64) >> shift])
                groups = np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1) if len(hits) else []
                passages.append([b" ".join(words[max(0, own[0] - reach):own[-1] + RUN_WORDS + reach]).decode()
                                 for own in groups])
                runs.append([" ".join(map(str, sorted({int(value) for value in hashes[own]}))) for own in groups])
            return passages, runs
        return search

    found = map_texts(docs, prepare, "passages array<string>, runs array<string>").where(F.size("passages") > 0)
    return (found.select("doc_id", F.explode(F.arrays_zip("passages", "runs")).alias("own"))
            .select("doc_id", F.col("own.passages").alias("passage"),
                    F.split("own.runs", " ").cast("array<bigint>").alias("runs")))


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's own score."""
    gaps = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        step = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row = np.maximum(0, np.append(0, np.maximum(step, row[1:] + GAP)))
        row = np.maximum.accumulate(row - gaps) + gaps  # gaps in the item
        best = max(best, float(row.max()))
    return best / (MATCH * len(item))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, least_score: float = 0.6) -> DataFrame:
    """Documents that hold a test item: doc_id, item_id and score (1: word for word).

    ``items`` has item_id and text. Reported are pairs whose alignment reaches
    ``least_score`` of an exact copy's. Null texts and items of fewer than five
    words match nothing. Repeated documents and items give one row a pair of ids.
    """
    known = stored(item_runs(items), "benchmark-runs")
    places = known.select(F.explode("runs").alias("run")).select(
        F.shiftrightunsigned("run", 64 - FILTER_BITS).alias("place")).distinct()
    bitmap = np.zeros(1 << FILTER_BITS, dtype=bool)
    bitmap[[row["place"] for row in places.collect()]] = True  # 2^20 places at most
    reach = known.agg(F.max(F.size("runs"))).first()[0] or 0
    passages = stored(shared_passages(docs, bitmap, reach + RUN_WORDS).withColumn(
        "passage_id", F.monotonically_increasing_id()), "shared-passages")

    runs = known.select("item_id", F.explode("runs").alias("run")).distinct()
    pairs = (passages.select("passage_id", F.explode("runs").alias("run")).join(runs, "run")
             .select("passage_id", "item_id").distinct()
             .join(passages.select("passage_id", "doc_id", "passage"), "passage_id")
             .join(known.select("item_id", "words"), "item_id"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        code = lambda text: np.array([codes[word] for word in text.encode().split()], dtype=np.uint64)
        for batch in batches:
            scores = []
            for words, text in zip(batch.column("words").to_pylist(), batch.column("passage").to_pylist()):
                item, passage = code(words), code(text)
                most = float(np.isin(item, passage).mean())  # no alignment scores more than the words in common
                scores.append(alignment(item, passage) if most >= least_score else most)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"),
                                              pa.array(scores, pa.float64())], ["doc_id", "item_id", "score"])

    kinds = [pairs.schema[name].dataType.simpleString() for name in ("doc_id", "item_id")]
    scored = pairs.select("doc_id", "item_id", "words", "passage").mapInArrow(
        align, f"doc_id {kinds[0]}, item_id {kinds[1]}, score double")
    return scored.where(F.col("score") >= least_score).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
