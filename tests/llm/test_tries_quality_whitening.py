"""The conversation trie, text quality and whitening against brute force, on rows made up here."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revrec.llm import quality
from revrec.llm.conversation_trie import conversation_trie
from revrec.llm.whitening import OFFSET, SCALE, whiten


def slow_trie(conversations):
    """Nodes as tuples of turns; ``conversations`` maps an id to its turns in order."""
    through, ends = defaultdict(list), defaultdict(list)
    for conv_id in sorted(conversations):
        turns = tuple(conversations[conv_id])
        for depth in range(len(turns) + 1):
            through[turns[:depth]].append(conv_id)
        ends[turns].append(conv_id)
    children = defaultdict(set)
    for node in through:
        if node:
            children[node[:-1]].add(node)
    rows = set()
    for node, ids in through.items():
        below = [other for other in through if other[:len(node)] == node]
        rows.add((ids[0], len(node), through[node[:-1]][0] if node else None, len(ids), len(children[node]),
                  sum(not children[other] for other in below),
                  sum((len(through[other]) - 1) * len(other[-1][1]) for other in below if other),
                  hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return rows


# Turns are made up for the test.
def random_conversations():
    random = np.random.default_rng(3)
    made = {i: [("user", "ab"[random.integers(2)] * random.integers(1, 3)) for _ in range(random.integers(1, 7))] for i in range(80)}
    made |= {i: [("system", "same"), ("user", "é𝄞")] for i in range(5000, 5040)}
    made[-7] = [("user", "a")] * 150
    made[9] = [("", ""), ("user", "")]
    return made


@pytest.mark.parametrize("most_below", [1, 30, 10_000])
def test_trie_matches_brute_force_wherever_it_is_divided(spark, most_below):
    made = random_conversations()
    rows = [(conv_id, place if place else None, role or None, text or None, "clash")
            for conv_id, turns in made.items() for place, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 0, "user", "a", "x")], "conv_id long, turn int, role string, text string, node string")
    silent = {12345: []}
    members = spark.createDataFrame([(i,) for i in (made | silent)], "conv_id long")
    found = conversation_trie(table, members, most_below).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == slow_trie(made | silent)


def test_trie_counts_repeated_turns_and_handles_no_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = spark.createDataFrame([(1, 0, "user", "a")] * 2 + [(2, 0, "user", "a")], schema)
    assert {row["depth"]: row["n_convs"] for row in conversation_trie(rows).collect()} == {0: 2, 1: 2, 2: 1}
    assert conversation_trie(spark.createDataFrame([], schema)).count() == 0


def labelled_texts():
    """Sentences, and texts of one repeated or decorated word; the latter are marked 0."""
    random = np.random.default_rng(5)
    words = np.array("the of and river stone water walks under bright small garden often because door".split())
    good = [" ".join(random.choice(words, random.integers(8, 60))) + "." for _ in range(240)]
    bad = [" ".join([random.choice(words)] * random.integers(8, 60)) for _ in range(60)]
    bad += [" ".join(word + "&&&" for word in random.choice(words, random.integers(8, 60))) for _ in range(60)]
    return [(i, text, int(i < len(good)), "clash") for i, text in enumerate(good + bad)]


def test_quality_of_texts_held_out(spark):
    rows = labelled_texts()
    odd = [(1000, None, 1, ""), (1001, "", 0, ""), (1002, "word " * 100_000, 0, ""), (7, rows[7][1], 1, "")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int, statistics string")
    labels = table.where("doc_id < 1000 and doc_id % 3 != 0").select("doc_id", "quality")
    labels = labels.union(labels).union(spark.createDataFrame([(5, None), (8, 7), (None, 1)], "doc_id long, quality int"))
    found = quality.classify_quality(table.drop("quality"), labels).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5) for row in found)
    held_out = {row["doc_id"]: row["predicted"] for row in found if row["doc_id"] < 1000 and row["doc_id"] % 3 == 0}
    assert np.mean([held_out[doc_id] == mark for doc_id, _, mark, _ in rows if doc_id in held_out]) > 0.95


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [row["score"] for row in quality.classify_quality(docs, none).collect()] == [0.5, 0.5]
    one_kind = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert all(row["predicted"] == 1 for row in quality.classify_quality(docs, one_kind).collect())
    assert quality.classify_quality(docs.limit(0), none).count() == 0


def test_pooled_values_are_the_closest_that_never_fall():
    assert quality.increasing(np.array([1.0, 3, 2, 2, 5, 4]), np.array([1.0, 1, 1, 2, 1, 3])).tolist() == [1, 2.25, 2.25, 2.25, 4.25, 4.25]


def check_whitening(found, vectors, most):
    """Compare with the eigenvectors of the covariance of the distinct vectors."""
    scaled = {i: np.floor(SCALE * np.array(vector, dtype=np.float32).astype(float)).astype(int) + OFFSET for i, vector in vectors}
    distinct = np.unique(np.array(list(scaled.values())), axis=0)
    centre = distinct.mean(axis=0)
    values, turned = np.linalg.eigh(np.cov(distinct.T, bias=True).reshape(len(centre), -1))
    count = min(most, int((values > 1e-9 * values.max()).sum()) if values.max() > 0 else 0)
    assert len(found) == count * len(vectors)
    for row in found:
        x, e = scaled[row["vec_id"]], values[-row["component"]]
        assert row["n"] == len(distinct)
        assert row["deviation"] == sum((len(distinct) * int(a) - int(s)) ** 2 for a, s in zip(x, distinct.sum(axis=0)))
        assert row["explained"] == pytest.approx(e / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9
    got, want, times = defaultdict(float), defaultdict(float), Counter(i for i, _ in vectors)
    for row in found:  # squares over components of equal variance don't depend on how these are turned
        e = values[-row["component"]]
        got[row["vec_id"], round(float(e), 6)] += row["whitened"] ** 2 / times[row["vec_id"]]
    for i, x in scaled.items():
        for component in range(1, count + 1):
            want[i, round(float(values[-component]), 6)] += ((x - centre) @ turned[:, -component]) ** 2 / values[-component]
    assert all(got[key] == pytest.approx(value, rel=1e-6, abs=1e-9) for key, value in want.items())


def test_whitening_matches_eigenvectors(spark):
    random = np.random.default_rng(6)
    vectors = [(i, random.normal(size=7).tolist()) for i in range(60)]
    vectors += [(100 + i, vector) for i, vector in vectors[:20]] + [(5, vectors[5][1])]
    odd = [(200, None), (201, []), (202, [1.0, None] + [0.0] * 5), (203, [float("nan")] * 7), (204, [float("inf")] * 7), (205, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("x", F.lit("clash"))
    check_whitening(whiten(table, 5).collect(), vectors, 5)


@pytest.mark.parametrize("vectors", [
    [np.eye(6)[i].tolist() for i in range(6)],  # five components of equal variance and one without
    [[float(i), 2.0 * i, -float(i), 3.0] for i in range(9)],  # all on one line
    [[float(i % 2), float(i // 2 % 2), float(i // 4)] for i in range(8)],  # corners of a cube
    [[1.0, 2.0]] * 4,
], ids=["axes", "line", "cube", "equal"])
def test_whitening_of_repeated_and_missing_variances(spark, vectors):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = whiten(table).collect()
    assert found == [] if len(set(map(tuple, vectors))) == 1 else check_whitening(found, list(enumerate(vectors)), 16) is None


def test_whitening_of_no_vectors(spark):
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
