"""A prefix trie over conversations: which beginnings they share, and what sharing saves.

Every distinct sequence of first turns is a node. Conversations are followed by
digests of their turns, so texts are read once and never shuffled. Equal
conversations become one sequence with a count. Beginnings with many turns
below them are upper nodes; what hangs below an upper node is dealt out whole,
and each task packs what it gets into double-array tries (Aoe, IEEE TSE 1989)
over dense turn numbers. One table of upper nodes then adds up what the tasks
found, so a beginning shared by very many conversations never fills a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revrec.llm.documents import stored
from revrec.session import ship_package

NO_ENDS = hashlib.sha256(b"").hexdigest()
ROOT = bytes(16)
IDS_TOGETHER = 4096  # ids that are ordered and joined at once before a digest reads them
TRIE_ROWS = 100_000  # turns from which a trie is packed rather than read on

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def follow_turns(turns: DataFrame) -> DataFrame:
    """Add ``node`` and ``parent``: digests of all turns up to each row, and up to the one before.

    Rows must come conversation by conversation in order of depth.
    """
    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = ROOT
        for batch in batches:
            nodes, parents = [], []
            for depth, key in zip(batch.column("depth").to_pylist(), batch.column("key").to_pylist()):
                parents.append(node if depth else None)
                node = hashlib.md5(node + key).digest() if depth else ROOT
                nodes.append(node)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())],
                                             [*batch.schema.names, "node", "parent"])

    return turns.mapInArrow(follow, "conv_id bigint, depth bigint, remaining bigint, characters bigint, key binary, "
                                    "node binary, parent binary")


def read_paths(conversations: DataFrame, members: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, the root at depth 0 included."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint"), F.lit(True).alias("spoken"), "turn", F.length(text).cast("bigint").alias("characters"),
        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("key"))
    ids = turns.select("conv_id") if members is None else members.select(F.col("conv_id").cast("bigint"))
    roots = ids.where(F.col("conv_id").isNotNull()).distinct().select(
        "conv_id", F.lit(False).alias("spoken"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit(0).cast("bigint").alias("characters"), F.lit(b"").alias("key"))
    whole = Window.partitionBy("conv_id")
    place = F.row_number().over(whole.orderBy("spoken", F.asc_nulls_first("turn"), "key"))
    ordered = (turns.union(roots).withColumn("depth", place.cast("bigint") - 1)
               .select("conv_id", "depth", (F.count("*").over(whole) - F.col("depth")).alias("remaining"), "characters", "key")
               .sortWithinPartitions("conv_id", "depth"))
    return stored(follow_turns(ordered), "trie-paths")


def distinct_sequences(paths: DataFrame) -> DataFrame:
    """(conv_id, copies, ends_sha256) of each sequence: its smallest conversation, their number and digest.

    Ids are ordered and joined in blocks; a digest then reads the blocks one after
    the other, which needs one task but no memory for them.
    """
    blocks = (paths.where("remaining = 1").groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("block"))
              .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
              .select("node", "block", F.get("ids", F.lit(0)).alias("conv_id"), F.size("ids").cast("bigint").alias("copies"),
                      F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
              .repartition("node").sortWithinPartitions("node", "block"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done):
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([row[0] for row in done], pa.int64()), "copies": pa.array([row[1] for row in done], pa.int64()),
                "ends_sha256": pa.array([row[2].hexdigest() for row in done], pa.string())})
        node, current = None, None
        for batch in batches:
            done = []
            for key, conv_id, copies, ids in zip(*(batch.column(name).to_pylist() for name in ("node", "conv_id", "copies", "ids"))):
                if key == node:
                    current[1] += copies
                    current[2].update(b"," + ids.encode())
                else:
                    done += [current] if current else []
                    node, current = key, [conv_id, copies, hashlib.sha256(ids.encode())]
            yield rows(done)
        if current:
            yield rows([current])

    return blocks.mapInArrow(digest, "conv_id bigint, copies bigint, ends_sha256 string")


class DoubleArray:
    """A trie in two arrays: child c of node s is at BASE[s] + c, where CHECK names s."""

    def __init__(self) -> None:
        self.base = np.zeros(1024, dtype=np.int64)
        self.check = np.full(1024, -1, dtype=np.int64)
        self.check[0] = 0  # the node above all tops
        self.first_free = 1

    def reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, dtype=np.int64))
            self.check = np.append(self.check, np.full(more, -1, dtype=np.int64))

    def free_places(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        while True:
            free = self.first_free + np.flatnonzero(self.check[self.first_free:] < 0)
            if len(free) >= count:
                return free[:count]
            self.reserve(len(self.check) + count)

    def place_children(self, parent: int, codes: np.ndarray) -> None:
        """Find a BASE at which all children of one node fall on free places."""
        offsets = codes - codes[0]
        for start in self.free_places(50):
            self.reserve(start + offsets[-1] + 1)
            if (self.check[start + offsets] < 0).all():
                break
        else:
            start = int(np.flatnonzero(self.check >= 0)[-1]) + 1  # nothing lies beyond
            self.reserve(start + offsets[-1] + 1)
        self.base[parent] = start - codes[0]
        self.check[start + offsets] = parent

    def insert(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Extend many sequences by a turn each: the nodes that ``codes`` lead to from ``states``."""
        pairs = np.unique(np.column_stack([states, codes]), axis=0)
        parents, starts, counts = np.unique(pairs[:, 0], return_index=True, return_counts=True)
        for parent, start, count in zip(parents[counts > 1], starts[counts > 1], counts[counts > 1]):
            self.place_children(parent, pairs[start:start + count, 1])
        single, code = parents[counts == 1], pairs[starts[counts == 1], 1]
        places = self.free_places(len(single) + 1)  # an only child fits anywhere
        self.base[single], self.check[places[:-1]] = places[:-1] - code, single
        self.first_free = int(self.free_places(1)[0])
        reached = self.base[states] + codes
        assert (self.check[reached] == states).all()
        return reached


def trie_nodes(rows: pa.Table) -> pa.RecordBatch:
    """Pack sequences, given by shard, conversation and depth, into a trie and describe its nodes."""
    columns = {name: rows.column(name).to_numpy() for name in ("conv_id", "depth", "characters", "copies")}
    top = pc.fill_null(rows.column("top"), False).to_numpy()
    key = pc.if_else(rows.column("top"), rows.column("node"), rows.column("key"))
    codes = pc.dictionary_encode(key).combine_chunks().indices.to_numpy().astype(np.int64)
    sequence = np.cumsum(top) - 1
    level = np.arange(len(codes)) - np.flatnonzero(top)[sequence]
    by_level = np.argsort(level, kind="stable")
    ends = np.cumsum(np.bincount(level))
    trie, states, place = DoubleArray(), np.zeros(sequence[-1] + 1, dtype=np.int64), np.empty(len(codes), dtype=np.int64)
    for begin, end in zip(np.append(0, ends), ends):
        here = by_level[begin:end]
        states[sequence[here]] = place[here] = trie.insert(states[sequence[here]], codes[here])

    # Rows are ordered by conversation, so a node's first row has its smallest one.
    nodes, first = np.unique(place, return_index=True)
    above = trie.check[nodes]
    size = len(trie.check)
    n_convs = np.bincount(place, columns["copies"], size).astype(np.int64)
    n_children = np.bincount(above, minlength=size)
    leaves = (n_children == 0).astype(np.int64)
    characters, smallest = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
    characters[nodes], smallest[nodes] = columns["characters"][first], columns["conv_id"][first]
    saved = (n_convs - 1) * characters
    deepest_first = np.argsort(-level[first], kind="stable")
    for group in np.split(deepest_first, np.cumsum(np.bincount(level[first])[::-1])[:-1]):
        np.add.at(leaves, above[group], leaves[nodes[group]])
        np.add.at(saved, above[group], saved[nodes[group]])

    ended = np.full(size, -1, dtype=np.int64)  # a sequence ends on one row, and no two are equal
    last = np.flatnonzero(pc.is_valid(rows.column("ends_sha256")).to_numpy())
    ended[place[last]] = last
    ends_at = ended[nodes]
    is_top = top[first]
    return pa.RecordBatch.from_pydict({
        "conv_id": smallest[nodes], "depth": columns["depth"][first], "parent_conv_id": pa.array(smallest[above], mask=is_top),
        "n_convs": n_convs[nodes], "n_children": n_children[nodes].astype(np.int64), "n_leaves": leaves[nodes],
        "saved_tokens": saved[nodes],
        "ends_sha256": rows.column("ends_sha256").combine_chunks().take(pa.array(ends_at, mask=ends_at < 0)),
        "above": rows.column("parent").combine_chunks().take(pa.array(first, mask=~is_top))})


def pack_tries(shards: DataFrame) -> DataFrame:
    """Describe the nodes of every shard, some shards at a time."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(part.num_rows for part in held) < TRIE_ROWS:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            shard = rows.column("shard")
            begun = pc.index(shard, shard[-1]).as_py()  # the last shard may go on
            if begun:
                yield trie_nodes(rows.slice(0, begun))
            held = rows.slice(begun).to_batches()
        if sum(part.num_rows for part in held):
            yield trie_nodes(pa.Table.from_batches(held).combine_chunks())

    return shards.mapInArrow(pack, "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
                                   "n_leaves bigint, saved_tokens bigint, ends_sha256 string, above binary")


def describe_upper(upper: DataFrame, tops: DataFrame) -> DataFrame:
    """The upper nodes, from their rows in each sequence and the tops of the tries below them.

    What a subtree holds is added up along conversations: every node counts in the
    smallest conversation through it, and a conversation passes what it has from
    some depth on to its node of that depth.
    """
    nodes = stored(upper.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.sum("copies").alias("n_convs"), F.min("characters").alias("characters"), F.min("ends_sha256").alias("ends_sha256")),
        "trie-upper")
    children = (nodes.select("parent").union(tops.select("above")).groupBy(F.col("parent").alias("node"))
                .agg(F.count("*").alias("n_children")))
    none, zero = F.lit(None).cast("binary"), F.lit(0).cast("bigint")
    parts = (nodes.select(none.alias("node"), "conv_id", "depth", zero.alias("leaves"),
                          ((F.col("n_convs") - 1) * F.col("characters")).alias("saved"))
             .union(tops.select(none, "conv_id", "depth", "n_leaves", "saved_tokens"))
             .union(upper.select("node", "conv_id", "depth", zero, zero)))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (parts.select("node", F.sum("leaves").over(onward).alias("leaves"), F.sum("saved").over(onward).alias("saved"))
            .where(F.col("node").isNotNull()).groupBy("node")
            .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    return stored(nodes.join(children, "node").join(sums, "node").select(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"), "trie-upper-sums")


def conversation_trie(conversations: DataFrame, members: DataFrame | None = None, most_below: int = 20_000) -> DataFrame:
    """One row per node of the prefix trie over (conv_id, turn, role, text).

    A node is a distinct sequence of first turns, equal in role and text; the root
    has none. Columns: conv_id, the smallest conversation that begins so; depth;
    parent_conv_id, that of the node above (null for the root); n_convs;
    n_children; n_leaves, the childless nodes in the subtree; saved_tokens, the
    characters of last turns in the subtree that needn't be processed again if each
    node is processed once; ends_sha256, the digest of the comma-joined ids of the
    conversations that end here.

    Turns are taken in the order of ``turn``, null first; turns of the same number,
    repeated rows included, all count, in the order of their digests. Null roles and
    texts are empty, and rows without conv_id are left out. ``members`` (conv_id) can
    list the conversations, if some have no turns. An empty table has no nodes.
    Further columns are ignored. A node with more than ``most_below`` turns below it
    is an upper node.
    """
    ship_package(conversations.sparkSession)
    paths = read_paths(conversations, members)
    sequences = distinct_sequences(paths)
    visits = stored(paths.join(sequences, "conv_id").withColumn("ends_sha256", F.when(F.col("remaining") == 1, F.col("ends_sha256"))),
                    "trie-sequences")
    crowded = stored(visits.groupBy("node").agg(F.sum("remaining").alias("below")).where(F.col("below") > most_below)
                     .select("node"), "trie-crowded")
    upper = visits.join(crowded, "node", "left_semi")
    lower = visits.join(crowded, "node", "left_anti")
    first = F.min("depth").over(Window.partitionBy("conv_id"))
    shard = F.min(F.when(F.col("top"), F.col("node"))).over(Window.partitionBy("conv_id"))
    shards = (lower.withColumn("top", F.col("depth") == first).withColumn("shard", shard)
              .repartition("shard").sortWithinPartitions("shard", "conv_id", "depth"))
    found = stored(pack_tries(shards), "trie-nodes")
    above = describe_upper(upper, found.where(F.col("above").isNotNull()))
    ids = above.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv_id"))
    nodes = (found.unionByName(above.select(F.col("parent").alias("above"), F.lit(None).cast("bigint").alias("parent_conv_id"),
                                            *(name for name in NODE_COLUMNS if name != "parent_conv_id")))
             .join(ids, "above", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above_conv_id"))
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))
    return nodes.select(*NODE_COLUMNS)
