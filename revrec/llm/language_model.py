"""Language-model scores from context-tree weighting over the corpus's bytes.

Each byte is predicted bit by bit. For every bit there is a tree of contexts,
from none to the four bytes before; each context counts zeros and ones, gives
the Krichevsky-Trofimov estimate, and is mixed with its longer contexts by how
well each has coded the training texts. Spark gathers the counts, weighs the
trees in parallel and stores the prediction of every byte that follows four
others anywhere in the corpus. Every task gets those of the frequent ones; the
others are joined.

A unigram word model beside it serves as the plain score to compare with.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revrec.llm.documents import stored, text_slices
from revrec.session import ship_package

END = 255  # never part of UTF-8: stands before and after every text
SMOOTHING = 0.1
# Four bytes and the next are frequent from this part of the corpus on, so at most so many are.
SHARE_OF_PAIRS = 1 << 21
PAIRS_IN_GROUP = 50_000
SHARE_OF_FREQUENT = 1_000_000  # a word is frequent from this part of all tokens on, so at most so many are
END_WORD = xxhash.xxh64_intdigest(b" ")  # the token that ends a text; no word holds a space


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and value of each byte of the texts and their ends, and where each text begins.

    A context is the four bytes before, the nearest in the highest bits.
    """
    edge = bytes([END] * 4)
    data = np.frombuffer(edge + edge.join(texts) + edge, dtype=np.uint8)
    before = data[3:-1].astype(np.uint32)
    for k in (2, 1, 0):
        before = (before << 8) | data[k:k - 4]
    lengths = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(lengths + 3) - lengths - 3
    inside = np.ones(len(before), dtype=bool)  # of four marks between texts only the first is coded
    inside[(starts[1:, None] - [3, 2, 1]).ravel()] = False
    inside[starts[-1] + lengths[-1]:] = False
    return before[inside], data[4:][inside], np.cumsum(lengths) - lengths


def pairs(before: np.ndarray, value: np.ndarray) -> np.ndarray:
    return (before.astype(np.int64) << 8) | value


def tokens(text: bytes) -> list[bytes]:
    return text.lower().split()  # on bytes, both touch ASCII only


def gather(docs: DataFrame, is_training: Column) -> tuple[DataFrame, DataFrame]:
    """Counts over all texts: (pair, n, met) and (word, n), words as 64-bit hashes.

    A pair is a context and the byte after it, in the lowest bits. ``n`` counts
    training texts only, ``met`` all.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        keys, sizes = [np.zeros(0, np.int64)] * 2, [np.zeros(0, np.int64)] * 2  # of other and of training texts

        def rows(kind: int, values: np.ndarray, counts: np.ndarray, trained: bool = True) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), kind, np.int32)), pa.array(values),
                 pa.array(counts if trained else np.zeros_like(counts)), pa.array(counts)], ["kind", "value", "n", "met"])

        def word_rows() -> pa.RecordBatch:
            hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], dtype=np.uint64).view(np.int64)
            return rows(1, hashes, np.fromiter(words.values(), np.int64, len(words)))

        texts_seen = 0
        for batch in batches:
            for part in text_slices(batch):
                own: tuple[list[bytes], list[bytes]] = [], []
                for text, trained in zip(part.column("text").to_pylist(), part.column("trained").to_pylist()):
                    own[bool(trained)].append((text or "").encode())
                texts_seen += len(own[1])
                for text in own[1]:
                    words.update(tokens(text))
                for side, texts in enumerate(own):
                    if texts:
                        new, found = np.unique(pairs(*contexts(texts)[:2]), return_counts=True)
                        keys[side], place = np.unique(np.append(keys[side], new), return_inverse=True)
                        sizes[side] = np.bincount(place, np.append(sizes[side], found), len(keys[side])).astype(np.int64)
                if len(words) > 1_000_000:
                    yield word_rows()
                    words.clear()
        for side in (0, 1):
            yield rows(0, keys[side], sizes[side], trained=side == 1)
        if texts_seen:
            yield word_rows()
            yield rows(1, np.array([END_WORD], np.uint64).view(np.int64), np.array([texts_seen]))

    counted = stored(docs.select("text", is_training.alias("trained"))
                     .mapInArrow(count, "kind int, value bigint, n bigint, met bigint")
                     .groupBy("kind", "value").agg(F.sum("n").alias("n"), F.sum("met").alias("met")), "corpus-counts")
    return (counted.where("kind = 0").select(F.col("value").alias("pair"), "n", "met"),
            counted.where("kind = 1").select(F.col("value").alias("word"), "n"))


def log_gamma_ratio(n: np.ndarray) -> np.ndarray:
    """log(gamma(n + 1/2) / gamma(1/2)) for whole numbers n >= 0, by Stirling's series."""
    x = n + 8.5
    series = (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)
    steps = sum(np.log(n + 0.5 + k) for k in range(8))
    return series - steps - 0.5 * np.log(np.pi)


def log_factorial(n: np.ndarray) -> np.ndarray:
    x = n + 9.0
    return ((x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)
            - sum(np.log(n + 1.0 + k) for k in range(8)))


def own_estimates(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the training bits with these counts, and the chance of a one."""
    coded = log_gamma_ratio(zeros) + log_gamma_ratio(ones) - log_factorial(zeros + ones)
    return coded, (ones + 0.5) / (zeros + ones + 1)


def weigh(own: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a context's mixture, and the weight of its own estimate in it."""
    mixed = np.logaddexp(own, longer) - np.log(2)
    return mixed, np.exp(own - mixed - np.log(2))


def mix(weight: np.ndarray, own: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return weight * own + (1 - weight) * lower


def bit_at(byte: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The node of the byte tree (1 is the root) where a byte's bit is chosen, and that bit."""
    return (1 << level) | (byte >> (8 - level)), (byte >> (7 - level)) & 1


def weigh_branches(pair: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Weigh the contexts of two to four bytes; those that share their two nearest bytes must come together.

    Returns the chance of each bit of each pair, mixed up to depth two, and for
    the two-byte contexts their nearest byte with the node (in the lowest bits),
    and zeros, ones and coding length there. A context that never met a bit leaves
    its prediction to the shorter one; if that of two bytes did not, it is NaN.
    """
    context, byte, trained = pair >> 8, pair & 255, n > 0
    chances, tops = np.full((len(pair), 8), np.nan), []
    for level in range(8):
        node, bit = bit_at(byte, level)
        keys4, row = np.unique(((context << 8) | node)[trained], return_inverse=True)
        if not len(keys4):
            break
        zeros4, ones4 = (np.bincount(row, (n * (bit == side))[trained], len(keys4)) for side in (0, 1))
        coded4, one4 = own_estimates(zeros4, ones4)
        keys3, up4 = np.unique((keys4 >> 16 << 8) | (keys4 & 255), return_inverse=True)
        zeros3, ones3, below3 = (np.bincount(up4, own, len(keys3)) for own in (zeros4, ones4, coded4))
        coded3, one3 = own_estimates(zeros3, ones3)
        mixed3, weight3 = weigh(coded3, below3)
        keys2, up3 = np.unique((keys3 >> 16 << 8) | (keys3 & 255), return_inverse=True)
        zeros2, ones2, below2 = (np.bincount(up3, own, len(keys2)) for own in (zeros3, ones3, mixed3))
        coded2, one2 = own_estimates(zeros2, ones2)
        mixed2, weight2 = weigh(coded2, below2)
        tops.append((((keys2 >> 16) << 8) | (keys2 & 255), zeros2, ones2, mixed2))

        upper = lambda lower, up: mix(weight2[up], one2[up], lower)
        for shift, keys, chance in ((16, keys2, one2), (8, keys3, upper(one3, up3)),
                                    (0, keys4, upper(mix(weight3[up4], one3[up4], one4), up3[up4]))):
            wanted = (context >> shift << 8) | node
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            chances[:, level] = np.where(keys[place] == wanted, np.where(bit, chance[place], 1 - chance[place]),
                                         chances[:, level])
    joined = [np.concatenate(own) for own in zip(*tops)] or [np.zeros(0, np.int64), *[np.zeros(0)] * 3]
    return chances, joined[0], joined[1:]


def learn_contexts(counts: DataFrame) -> DataFrame:
    """log10 probability of each pair's byte after its context: pair, met and log.

    Trees of different last two bytes are weighed in parallel, then what joins them.
    """
    groups = 256 + counts.count() // PAIRS_IN_GROUP

    def branches(rows: pa.Table) -> pa.Table:
        pair, n = rows["pair"].to_numpy(), rows["n"].to_numpy()
        chances, nodes, sums = weigh_branches(pair, n)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, chances.size + 1, 8), pa.int32()),
                                         pa.array(chances.ravel(), pa.float32()))
        none = lambda size, kind: pa.nulls(size, kind)
        columns = [(pa.array(pair), pa.array(nodes)), (rows["met"].combine_chunks(), none(len(nodes), pa.int64())),
                   (lists, none(len(nodes), lists.type)), *((none(len(pair), pa.float64()), pa.array(own)) for own in sums)]
        return pa.table([pa.chunked_array(own) for own in columns], ["pair", "met", "chances", "zeros", "ones", "coded"])

    group = F.pmod(F.xxhash64(F.shiftright("pair", 24)), F.lit(groups))
    weighed = stored(counts.groupBy(group.alias("group")).applyInArrow(
        branches, "pair bigint, met bigint, chances array<float>, zeros double, ones double, coded double"), "contexts")
    zeros, ones, below = np.zeros((3, 256, 256))  # by nearest byte and node
    for row in weighed.where("met is null").groupBy("pair").agg(*(F.sum(own).alias(own) for own in ("zeros", "ones", "coded"))).collect():
        place = divmod(row["pair"], 256)
        zeros[place], ones[place], below[place] = row["zeros"], row["ones"], row["coded"]
    own1, one1 = own_estimates(zeros, ones)
    mixed1, weight1 = weigh(own1, below)
    own0, one0 = own_estimates(zeros.sum(axis=0), ones.sum(axis=0))
    _, weight0 = weigh(own0, mixed1.sum(axis=0))
    one1 = np.where(zeros + ones > 0, one1, one0)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair = batch.column("pair").to_numpy()
            lower = batch.column("chances").flatten().to_numpy(zero_copy_only=False).reshape(-1, 8).astype(float)
            nearest, logs = pair >> 32, np.zeros(len(pair))
            for level in range(8):
                node, bit = bit_at(pair & 255, level)
                top, last = (np.where(bit, one, 1 - one) for one in (one0[node], one1[nearest, node]))
                longer = np.where(np.isnan(lower[:, level]), last, lower[:, level])
                logs += np.log10(mix(weight0[node], top, mix(weight1[nearest, node], last, longer)))
            yield pa.RecordBatch.from_arrays([batch.column("pair"), batch.column("met"), pa.array(logs)], ["pair", "met", "log"])

    return stored(weighed.where("met is not null").select("pair", "met", "chances").mapInArrow(
        finish, "pair bigint, met bigint, log double"), "byte-logs")


class PairLogs:
    """The logs of some pairs, placed by hash; a pair whose slot is taken goes to the next free one."""

    def __init__(self, pair: np.ndarray, logs: np.ndarray):
        self.bits = max(1, (2 * len(pair)).bit_length())
        self.names, self.logs = np.full(1 << self.bits, -1), np.zeros(1 << self.bits)
        slot, left = self.slot_of(pair), np.arange(len(pair))
        while len(left):
            free = left[self.names[slot[left]] == -1]
            self.names[slot[free]] = pair[free]
            placed = self.names[slot[left]] == pair[left]
            self.logs[slot[left[placed]]] = logs[left[placed]]
            left = left[~placed]
            slot[left] = self.after(slot[left])

    def slot_of(self, pair: np.ndarray) -> np.ndarray:
        return ((pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def after(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def look_up(self, pair: np.ndarray) -> np.ndarray:
        """The log of each pair, NaN for those not held."""
        slot = self.slot_of(pair)
        held = self.names[slot]
        logs = np.where(held == pair, self.logs[slot], np.nan)
        left = np.flatnonzero((held != pair) & (held != -1))
        while len(left):
            slot[left] = self.after(slot[left])
            held = self.names[slot[left]]
            hit = held == pair[left]
            logs[left[hit]] = self.logs[slot[left[hit]]]
            left = left[~hit & (held != -1)]
        return logs


def count_by_text(pair: np.ndarray, text: np.ndarray, texts: int) -> tuple[pa.Array, pa.Array]:
    """For each text the list of its distinct pairs, and how often it holds them."""
    names, code = np.unique(pair, return_inverse=True)
    found, times = np.unique(text * max(1, len(names)) + code, return_counts=True)
    own, code = np.divmod(found, max(1, len(names)))
    ends = pa.array(np.searchsorted(own, np.arange(texts + 1)), pa.int32())
    return tuple(pa.ListArray.from_arrays(ends, pa.array(values, pa.int64())) for values in (names[code], times))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from rows where ``held_out`` is false and score every whole text.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score
    and bits_per_byte. Tokens are lower-cased words and one end for each text;
    base_score is their smoothed unigram log10 probability, score that of the
    text's bytes under the context trees. Null texts count as empty; repeated rows
    give a row each. Without training rows every byte is equally likely.
    """
    spark = docs.sparkSession
    counts, words = gather(docs, ~held_out)
    byte_logs = learn_contexts(counts)
    met = byte_logs.agg(F.coalesce(F.sum("met"), F.lit(0))).first()[0]
    common = byte_logs.where(F.col("met") >= met / SHARE_OF_PAIRS).select("pair", "log").toArrow()
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {row["word"]: row["n"] for row in
                words.where((F.col("n") >= train_tokens / SHARE_OF_FREQUENT)).collect()}
    model = spark.sparkContext.broadcast((common["pair"].to_numpy(), common["log"].to_numpy(), frequent))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *common, frequent = model.value
        common_logs, number = PairLogs(*common), TaskContext.get().partitionId() << 33
        known: dict[bytes, tuple[int, float]] = {}
        for batch in batches:
            for part in text_slices(batch):
                if len(known) > 500_000:
                    known.clear()
                texts = [(text or "").encode() for text in part.column("text").to_pylist()]
                before, value, starts = contexts(texts)
                pair = pairs(before, value)
                logs = common_logs.look_up(pair)
                others = np.flatnonzero(np.isnan(logs))
                logs[others] = 0
                rare_pairs = count_by_text(pair[others], np.searchsorted(starts, others, side="right") - 1, len(texts))
                sizes, sums, seen, rare, rare_counts = [], [], [], [], []
                for text in texts:
                    own = Counter(tokens(text))
                    own[b" "] = 1  # the end
                    total, common, others, times = 0.0, 0, [], []
                    for word, n in own.items():
                        entry = known.get(word)
                        if entry is None:
                            code = int(np.int64(np.uint64(xxhash.xxh64_intdigest(word))))
                            count = frequent.get(code)
                            entry = known[word] = (code, np.nan if count is None else float(np.log10(count + SMOOTHING)))
                        if entry[1] == entry[1]:
                            total += n * entry[1]
                            common += n
                        else:
                            others.append(entry[0])
                            times.append(n)
                    sizes.append(sum(own.values()))
                    sums.append(total)
                    seen.append(common)
                    rare.append(others)
                    rare_counts.append(times)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(range(number, number + len(texts)), pa.int64()),
                     pa.array(map(len, texts), pa.int64()), pa.array(sizes, pa.int64()), pa.array(seen, pa.int64()),
                     pa.array(sums, pa.float64()), pa.array(np.add.reduceat(logs, starts)), pa.array(rare, pa.list_(pa.int64())),
                     pa.array(rare_counts, pa.list_(pa.int64())), *rare_pairs],
                    ["doc_id", "held_out", "row", "n_bytes", "n_tokens", "n_known", "total", "score", "rare", "times",
                     "pairs", "pair_times"])
                number += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text", held_out.alias("held_out")).mapInArrow(
        score, f"doc_id {kind}, held_out boolean, row bigint, n_bytes bigint, n_tokens bigint, n_known bigint, "
               "total double, score double, rare array<bigint>, times array<bigint>, "
               "pairs array<bigint>, pair_times array<bigint>"), "scored-texts")
    # Rare words and pairs are too many to send to every task: their counts and logs are joined.
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("own"))
            .select("row", F.col("own.rare").alias("word"), F.col("own.times").alias("times")))
    count = F.coalesce("n", F.lit(0))
    rare = rare.join(words, "word", "left").select(
        "row", (F.col("times") * F.log10(count + SMOOTHING)).alias("total"),
        F.when(count > 0, F.col("times")).otherwise(0).alias("known"), F.lit(0.0).alias("logs"))
    rare_pairs = (scored.select("row", F.explode(F.arrays_zip("pairs", "pair_times")).alias("own"))
                  .select("row", F.col("own.pairs").alias("pair"), F.col("own.pair_times").alias("times"))
                  .join(byte_logs, "pair")
                  .select("row", F.lit(0.0).alias("total"), F.lit(0).alias("known"), (F.col("times") * F.col("log")).alias("logs")))
    rare = rare.unionByName(rare_pairs).groupBy("row").agg(
        F.sum("total").alias("rare_total"), F.sum("known").alias("rare_known"), F.sum("logs").alias("rare_logs"))
    scale = float(np.log10(train_tokens + SMOOTHING * (distinct + 1)))
    base = F.col("total") + F.coalesce("rare_total", F.lit(0.0)) - F.col("n_tokens") * scale
    log_score = F.col("score") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), log_score.alias("score"),
        (-log_score * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))
