"""SimHash fingerprints of texts and groups of near-duplicates.

Fingerprints are indexed as a hierarchy. Upper nodes share masked bit patterns:
two fingerprints that differ in at most k bits agree on two of k + 2 blocks of
bits, so they meet in some node. A node with very many fingerprints is divided
by longer masks in the same way. Within a node, fingerprints are sorted by Gray
rank, so that neighbours differ in few bits; every group keeps the bits common
to it, and pairs of groups whose common bits differ in more than k places are
pruned as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revrec.llm.components import connected_components
from revrec.llm.documents import map_texts, stored
from revrec.session import ship_package

SEED = 42
LEAF = 32  # fingerprints in the index's smallest groups
MOST_IN_NODE = 4096


def fingerprint(text: str, shingle_words: int) -> int:
    """The text's SimHash; 0 if it has no words."""
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for begin in range(0, last, 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                           for i in range(begin, min(last, begin + (1 << 16)))], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def blocks(free: int, count: int) -> list[int]:
    """Divide the set bits of ``free`` into ``count`` masks of about equal size."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    cuts = [round(k * len(bits) / count) for k in range(count + 1)]
    return [sum(bits[a:b]) for a, b in zip(cuts, cuts[1:])]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def gray_rank(value: Column) -> Column:
    """Where a bit pattern stands in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def index_nodes(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """File each (print, member) under its upper nodes: mask, pattern, print, member.

    Nodes above MOST_IN_NODE are divided by longer masks. At 12 free bits no node
    can hold more, so this ends after a few levels.
    """
    masks = [a | b for a, b in combinations(blocks((1 << 64) - 1, max_bits + 2), 2)]
    rows = fingerprints.select(F.explode(F.array(*(F.lit(signed(m)) for m in masks))).alias("mask"), "print", "member")
    rows = rows.select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("pattern"), "print", "member")
    spark, finished = fingerprints.sparkSession, []
    while True:
        crowded = stored(rows.groupBy("mask", "pattern").count().where(F.col("count") > MOST_IN_NODE)
                         .drop("count"), "crowded-nodes")
        divided = {row["mask"] for row in crowded.select("mask").distinct().collect()}
        if not divided:
            break
        finished.append(rows.join(crowded, ["mask", "pattern"], "left_anti"))
        longer = {mask: [mask % (1 << 64) | part for part in blocks(~mask % (1 << 64), max_bits + 1)] for mask in divided}
        children = spark.createDataFrame([(mask, signed(m)) for mask, own in longer.items() for m in own],
                                         "mask long, child long")
        rows = (rows.join(crowded, ["mask", "pattern"]).join(F.broadcast(children), "mask")  # a few masks
                .select(F.col("child").alias("mask"), F.col("print").bitwiseAND(F.col("child")).alias("pattern"),
                        "print", "member"))
    for part in finished:
        rows = rows.union(part)
    return rows


def close_pairs(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_bits``, for fingerprints sorted by Gray rank."""
    n = len(prints)
    levels = [(prints, prints)]  # bits set in all, and in any, of each group
    width = LEAF
    while True:
        starts = np.arange(0, n, width)
        levels.append((np.bitwise_and.reduceat(prints, starts), np.bitwise_or.reduceat(prints, starts)))
        if len(starts) == 1:
            break
        width *= 2
    left = right = np.zeros(1, dtype=np.int64)
    for level in range(len(levels) - 1, 0, -1):
        every, some = levels[level]
        common = ~(every ^ some)
        apart = np.bitwise_count((every[left] ^ every[right]) & common[left] & common[right])
        left, right = left[apart <= max_bits], right[apart <= max_bits]
        if level > 1:
            size = len(levels[level - 1][0])
            left, right = (np.concatenate([2 * left, 2 * left, 2 * left + 1, 2 * left + 1]),
                           np.concatenate([2 * right, 2 * right + 1, 2 * right, 2 * right + 1]))
            inside = (left <= right) & (right < size)
            left, right = left[inside], right[inside]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    step = np.arange(LEAF)
    for begin in range(0, len(left), 1024):
        a = left[begin:begin + 1024, None] * LEAF + step
        b = right[begin:begin + 1024, None] * LEAF + step
        apart = np.bitwise_count(prints[np.minimum(a, n - 1)][:, :, None] ^ prints[np.minimum(b, n - 1)][:, None, :])
        k, i, j = np.nonzero(apart <= max_bits)
        i, j = a[k, i], b[k, j]
        inside = (i < j) & (j < n)
        found.append((i[inside], j[inside]))
    return tuple(np.concatenate(side) for side in zip(*found))


def spanning_links(prints: np.ndarray, members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a node's members as all its close pairs do, fewer than members."""
    i, j = close_pairs(prints, max_bits)
    root = np.arange(len(prints))
    while True:
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
        root = root[root]
        if (root == before).all():
            break
    linked = root != np.arange(len(root))
    return members[linked], members[root[linked]]


def link_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between members whose distinct fingerprints differ in at most ``max_bits`` bits.

    Takes one row (print, member) per distinct fingerprint. Pairs that a node's
    other links connect anyway are left out.
    """
    ship_package(fingerprints.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.zeros((4, 0), dtype=np.int64)  # the last node's rows, which may go on in the next batch
        for batch in chain(batches, [None]):
            if batch is not None:
                columns = [batch.column(k).to_numpy() for k in range(4)]
                waiting = np.concatenate([waiting, np.stack(columns)], axis=1)
            mask, pattern, prints, members = waiting
            if not len(mask):
                continue
            starts = np.flatnonzero(np.append(True, (np.diff(mask) != 0) | (np.diff(pattern) != 0)))
            ends = np.append(starts[1:], len(mask))
            if batch is not None:
                waiting = waiting[:, starts[-1]:]
                starts, ends = starts[:-1], ends[:-1]
            shared = ends - starts > 1
            links = [spanning_links(prints[a:b].view(np.uint64), members[a:b], max_bits)
                     for a, b in zip(starts[shared], ends[shared])]
            if links:
                a, b = (np.concatenate(side) for side in zip(*links))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    nodes = (index_nodes(fingerprints, max_bits).repartition("mask", "pattern")
             .sortWithinPartitions("mask", "pattern", gray_rank(F.col("print"))))
    return nodes.mapInArrow(search, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and group of each whole text: doc_id, fingerprint, component_id.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
    component_id is the smallest doc_id that links reach. Null texts and texts
    without words have fingerprint zero and are linked like any other; repeated
    rows give a row each.
    """
    hashed = stored(map_texts(docs, lambda: lambda texts: [
        [signed(fingerprint(text, shingle_words)) for text in texts]], "print bigint"), "fingerprints")
    distinct = stored(hashed.groupBy("print").agg(F.min("doc_id").alias("member")), "distinct-fingerprints")
    links = link_fingerprints(distinct.where(F.col("member").isNotNull()), max_bits)
    components = connected_components(links)
    groups = distinct.join(components, distinct["member"] == components["node"], "left").select(
        "print", F.coalesce("component", "member").alias("component_id"))
    return hashed.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
