"""Operators that compare or count across a corpus, against brute force on small rows."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from revrec.llm import decontamination, language_model, simhash, vector_search
from revrec.llm.components import connected_components


def smallest_reachable(nodes, linked):
    root = {node: node for node in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in nodes:
        for b in nodes:
            if linked(a, b):
                one, other = find(a), find(b)
                root[max(one, other)] = min(one, other)
    return {node: find(node) for node in nodes}


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in rows} == (
        dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100) | {200: 200, 201: 200})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_fingerprint(text):
    words = [word for word in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if word]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    random = np.random.default_rng(1)
    base = [" ".join(random.choice(list("abcdefgh"), 60)) for _ in range(12)]
    texts = base + [text.upper() for text in base[:4]] + [text + " x" for text in base] + [None, "", " \t", "Ä b", "one", "a b c d"] * 2
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    found = simhash.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    prints = {i: slow_fingerprint(text) for i, text in enumerate(texts)}
    assert {row["doc_id"]: int(row["fingerprint"], 16) for row in found} == prints
    expected = smallest_reachable(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {row["doc_id"]: row["component_id"] for row in found} == expected
    assert simhash.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_crowded_index_nodes_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MOST_IN_NODE", 40)
    random = np.random.default_rng(2)
    centre = int(random.integers(1 << 62))
    prints = sorted({centre ^ sum({1 << int(bit) for bit in random.integers(0, 64, random.integers(0, 6))}) for _ in range(300)})
    rows = spark.createDataFrame([(simhash.signed(value), i) for i, value in enumerate(prints)], "print long, member long")
    found = {row["node"]: row["component"] for row in connected_components(simhash.link_fingerprints(rows, 2)).collect()}
    expected = smallest_reachable(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: found.get(i, i) for i in range(len(prints))} == expected


def test_gray_index_finds_all_close_pairs():
    random = np.random.default_rng(4)
    prints = np.unique(random.integers(0, 1 << 12, 700).astype(np.uint64))
    rank = prints.copy()
    for shift in (1, 2, 4, 8):
        rank ^= rank >> np.uint64(shift)
    prints = prints[np.argsort(rank)]
    i, j = simhash.close_pairs(prints, 2)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert set(zip(i.tolist(), j.tolist())) == set(zip(*(side.tolist() for side in np.nonzero(np.triu(near, 1)))))


def test_benchmark_items_are_found_exact_and_edited(spark):
    random = np.random.default_rng(6)
    word = lambda: "".join(random.choice(list("abcdefghij"), 5))
    items = [[word() for _ in range(30)] for _ in range(3)]
    edited = items[1].copy()
    edited[6], edited[20] = "changed", "edited"
    del edited[13]
    noise = lambda n: " ".join(word() for _ in range(n))
    texts = [f"{noise(50)} {' '.join(items[0]).upper()}! {noise(80)}", f"{noise(9)} {', '.join(edited)} {noise(3)}",
             noise(200), None, "", " ".join(items[2][:7]) + noise(40), " ".join(items[0])]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)] + [(0, texts[0], 1)], "doc_id long, text string, item_id int")
    known = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(items)] + [(8, None), (9, "too short"), (0, " ".join(items[0]))],
                                  "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["score"] for row in decontamination.find_benchmark_passages(docs, known).collect()}
    assert set(found) == {(0, 0), (1, 1), (6, 0)}
    assert found[0, 0] == found[6, 0] == 1 and 0.7 < found[1, 1] < 1
    assert decontamination.find_benchmark_passages(docs, known.limit(0)).count() == 0


def test_an_edited_copy_is_found_beside_an_exact_one(spark):
    # Words made up for this test; the edited copy keeps only the item's last run.
    words = [f"w{i}" for i in range(20)]
    edited = ["other" if i in (4, 9, 14) else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = {row["doc_id"]: row["score"] for row in decontamination.find_benchmark_passages(docs, items).collect()}
    assert found == {1: 1.0, 2: 0.775}


def test_alignment_matches_the_textbook_recurrence():
    random = np.random.default_rng(7)
    for _ in range(50):
        a, b = random.integers(0, 4, 8), random.integers(0, 4, 15)
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (2 if x == y else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert math.isclose(decontamination.alignment(a, b), table.max() / 16)


def test_nearest_vectors_with_ties_and_unusable_rows(spark):
    random = np.random.default_rng(8)
    vectors = {i: random.normal(size=8).tolist() for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 640)}  # copies: ties go to smaller ids
    unusable = {700: None, 701: [0.0] * 8, 800: [float("nan")] * 8, 702: [1.0] * 7 + [None], 703: [float("inf")] * 8, 704: []}
    frame = spark.createDataFrame([(i, v, 1.0) for i, v in (vectors | unusable).items()], "vec_id long, embedding array<double>, score double")
    rows = vector_search.nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect()
    found = {}
    for row in sorted(rows, key=lambda row: row["rank"]):
        found.setdefault(row["query_id"], []).append(row["vec_id"])
    assert set(found) == set(range(0, 700, 100)) and found[0] == list(range(600, 610)) and found[600] == [0, *range(601, 610)]
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = 0
    for query, own in found.items():
        distance = np.sqrt(((matrix - matrix[ids == query]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        hits += len(set(own) & set(ids[np.lexsort((ids, distance))[:10]].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert vector_search.nearest_vectors(frame.limit(0), F.lit(True)).count() == 0


def test_repeated_vector_ids_count_once(spark):
    vectors = [(i, [float(i), 1.0]) for i in range(1, 15)] * 2 + [(9, [1.5, 1.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows = vector_search.nearest_vectors(frame, F.col("vec_id") == 1, k=4).orderBy("rank").collect()
    assert [(row["rank"], row["vec_id"], row["score"]) for row in rows] == [(1, 9, 0.5), (2, 2, 1.0), (3, 3, 2.0), (4, 4, 3.0)]


def test_ids_of_a_common_length_are_thinned_before_they_are_ordered(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PIVOTS", 4)
    rows = spark.range(20_000).select(F.col("id").alias("vec_id"), F.when(F.col("id") < 10, 3).otherwise(2).alias("size"))
    counts = {row["size"]: row["count"] for row in vector_search.thinned_ids(rows).groupBy("size").count().collect()}
    assert counts[3] == 10 and 64 <= counts[2] < 256
    vectors = rows.withColumn("embedding", F.array_repeat(F.col("vec_id").cast("double"), F.col("size")))
    assert {size: own.shape for size, own in vector_search.choose_pivots(vectors).items()} == {2: (4, 2), 3: (4, 3)}


def test_language_model_scores(spark):
    texts = ["the cat sat on the mat " * 5, "the dog sat", None, "", "THE cat zebra", "é 你好"] * 6
    docs = spark.createDataFrame([(i, text, i % 6 == 4, 1.0) for i, text in enumerate(texts)], "doc_id long, text string, held boolean, score double")
    rows = {row["doc_id"]: row for row in language_model.score_documents(docs, F.col("held")).collect()}
    split = lambda text: [word for word in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if word] + [None]
    counts = Counter(word for i, text in enumerate(texts) if i % 6 != 4 for word in split(text))
    total = counts.total()
    for i, text in enumerate(texts):
        words = split(text)
        base = sum(math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1))) for word in words)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(rows[i]["base_score"], base, rel_tol=1e-9)
    assert rows[0]["bits_per_byte"] < 1 and rows[4]["score"] < rows[1]["score"] < 0
    untrained = language_model.score_documents(docs.where("doc_id < 3"), F.lit(True)).collect()
    assert all(math.isclose(row["score"], -8 * math.log10(2) * (len((texts[row["doc_id"]] or "").encode()) + 1), rel_tol=1e-5) for row in untrained)


def test_byte_probabilities_add_up_in_every_context(spark):
    docs = spark.createDataFrame([(i, f"some text {i} with {i * i} words") for i in range(50)], "doc_id long, text string")
    counts, _ = language_model.gather(docs, F.lit(True))
    context = F.explode(F.array(*(F.shiftright("pair", 8).bitwiseAND(~((1 << bits) - 1)) for bits in (0, 8, 16, 24, 32))))
    every = counts.select(context.alias("context")).distinct().select(
        F.explode(F.sequence(F.col("context") * 256, F.col("context") * 256 + 255)).alias("pair"))
    asked = every.join(counts, "pair", "left").fillna(0)
    sums = language_model.learn_contexts(asked).groupBy(F.shiftright("pair", 8)).agg(F.sum(F.pow(F.lit(10.0), "log")).alias("sum")).toPandas()
    assert len(sums) > 300 and np.allclose(sums["sum"], 1, atol=1e-4)


def slow_log_score(training, text):
    """The context trees in plain form, one bit at a time."""
    def bits(text):
        data = b"\xff" * 4 + text.encode() + b"\xff"
        for i in range(4, len(data)):
            for level in range(8):
                yield data[i - 4:i], (1 << level) | (data[i] >> (8 - level)), data[i] >> (7 - level) & 1

    counts, longer = defaultdict(lambda: [0, 0]), defaultdict(set)
    for own in training:
        for before, node, bit in bits(own):
            for depth in range(5):
                counts[before[4 - depth:], node][bit] += 1
                if depth < 4:
                    longer[before[4 - depth:], node].add(before[3 - depth:])

    @cache
    def coded(context, node):
        zeros, ones = counts[context, node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
        if len(context) == 4:
            return own, own
        return own, np.logaddexp(own, sum(coded(name, node)[1] for name in longer[context, node])) - math.log(2)

    def chance(before, node, depth=0):
        context, following = before[4 - depth:], before[3 - depth:]
        zeros, ones = counts[context, node]
        one = (ones + 0.5) / (zeros + ones + 1)
        if depth == 4 or (following, node) not in counts:
            return one
        own, mixed = coded(context, node)
        weight = math.exp(own - mixed) / 2
        return weight * one + (1 - weight) * chance(before, node, depth + 1)

    return sum(math.log10(one if bit else 1 - one) for before, node, bit in bits(text) for one in [chance(before, node)])


@pytest.mark.parametrize("share", [4, 1 << 21])
def test_rare_contexts_count_in_the_score(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "SHARE_OF_PAIRS", share)
    texts = ["the cat sat on the mat " * 4000, "a quick zebra", "é quick zebras", "the quick zebra", "xyz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row["doc_id"]: row["score"] for row in language_model.score_documents(docs, F.col("doc_id") > 2).collect()}
    assert all(math.isclose(rows[i], slow_log_score(texts[:3], texts[i]), rel_tol=1e-5) for i in (1, 2, 3, 4))
