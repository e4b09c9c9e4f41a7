"""Shared openings of conversations, counted in a prefix trie.

Each distinct opening (the first d turns, role and text) of a conversation is a node.
The trie tells how often openings repeat, where conversations branch, and how many
bytes need not be processed again when a shared opening is processed once.

Turns get dictionary numbers, so that a conversation is a short list of integers. These
lists are sorted and cut into ranges of bounded size. Each range builds a ternary search
tree, the middle list first so that it stays balanced, and one pass from the leaves up
adds members, leaves and savings. Only openings that cross the border between two ranges
occur in more than one tree. All their figures are sums over the trees, because each
opening and each branch counts itself only in the first range that holds it.

Groups of equal conversations are folded into a few rows before they reach a tree, so
their size does not matter. The turn numbers of one conversation (8 bytes a turn) must fit
in a task; its texts need not.

Defined results: a null role or text counts as empty. Turns with equal ``turn`` are ordered
by role, then text, a null ``turn`` first; repeated rows are repeated turns. Rows without
conv_id take no part. Without conversations there is no node, not even the root.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricseal.llm.corpus import stored

#: About how many turns one search tree holds.
RANGE_TURNS = 250_000
#: Most ids of equal conversations that are folded into one row.
FOLD = 50_000
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

_FOLDED = "turns array<long>, sizes array<int>, n_convs long, conv_id long, ids binary"
_DISTINCT = "shard int, turns array<long>, sizes array<int>, n_convs long, conv_id long, ends_sha256 string"
_NODES = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_RESULT = ["conv_id", "depth", "parent_conv_id", *_SUMS[:3], "saved_tokens", "ends_sha256"]


def turn_order() -> Column:
    """Place of a row in its conversation, from 1: by turn, null first, then role and text."""
    return F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))


def _encoded(turns: DataFrame) -> DataFrame:
    """(conv_id, turns, sizes): dictionary numbers and UTF-8 lengths of every conversation's turns, in order."""
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text)
    # The role's length keeps (role, text) pairs apart that read the same when joined.
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    placed = stored(
        rows.select("conv_id", turn_order().alias("at"), digest.alias("digest"), F.octet_length("text").alias("size")),
        "trie-turns",
    )
    numbers = stored(placed.select("digest").distinct().select("digest", F.monotonically_increasing_id().alias("number")), "trie-dictionary")
    turn = F.struct("at", "number", "size")
    return (
        placed.join(numbers, "digest")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("all"))
        .select("conv_id", F.col("all.number").alias("turns"), F.col("all.size").alias("sizes"))
    )


def _runs(rows: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Each row of sorted batches as a list of values."""
    for batch in rows:
        yield from map(list, zip(*(c.to_pylist() for c in batch.columns)))


def _batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_SEQUENCE = [("turns", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("n_convs", pa.int64()), ("conv_id", pa.int64())]


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold up to FOLD neighbouring rows of equal conversations into one that lists their ids in order."""
    schema = pa.schema([*_SEQUENCE, ("ids", pa.binary())])
    turns = sizes = None
    ids: list[str] = []
    out: list = []
    for conv_id, own, own_sizes in _runs(batches):
        if own != turns or len(ids) == FOLD:
            if ids:
                out.append((turns, sizes, len(ids), int(ids[0]), ",".join(ids).encode()))
            if len(out) == 1000:
                yield _batch(out, schema)
                out = []
            turns, sizes, ids = own, own_sizes, []
        ids.append(str(conv_id))
    if ids:
        yield _batch([*out, (turns, sizes, len(ids), int(ids[0]), ",".join(ids).encode())], schema)


def _join_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct conversation of a range, with the digest of all its ids."""
    schema = pa.schema([("shard", pa.int32()), *_SEQUENCE, ("ends_sha256", pa.string())])
    shard = TaskContext.get().partitionId()
    now, digest, out = None, None, []
    for turns, sizes, n, conv_id, ids in _runs(batches):
        if now is not None and turns == now[1]:
            digest.update(b",")
            now[3] += n
        else:
            if now is not None:
                out.append((*now, digest.hexdigest()))
            if len(out) == 1000:
                yield _batch(out, schema)
                out = []
            now, digest = [shard, turns, sizes, n, conv_id], hashlib.sha256()
        digest.update(ids)
    if now is not None:
        yield _batch([*out, (*now, digest.hexdigest())], schema)


def _middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every stretch before its halves."""
    stretches = [(0, n)]
    while stretches:
        low, high = stretches.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += [(middle + 1, high), (low, middle)]


def _shared_length(a: list[int] | None, b: list[int] | None) -> int:
    """Number of equal turns at the start of both lists, or -1 if there is no other list."""
    if a is None or b is None:
        return -1
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class TernaryTree:
    """Openings as nodes: alternatives in ``lower`` and ``higher``, the next turn below ``equal``.

    Node 0 is the root; as a link, 0 means none. A node always follows its parent.
    """

    def __init__(self) -> None:
        self.turn, self.size, self.parent, self.depth = (array("q", [0]) for _ in range(4))
        self.lower, self.equal, self.higher = (array("q", [0]) for _ in range(3))
        self.members, self.first = array("q", [0]), array("q", [2**63 - 1])
        self.ends: dict[int, str] = {}

    def _add(self, turn: int, size: int, parent: int) -> int:
        self.turn.append(turn)
        self.size.append(size)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        self.members.append(0)
        self.first.append(2**63 - 1)
        for links in (self.lower, self.equal, self.higher):
            links.append(0)
        return len(self.turn) - 1

    def _below(self, parent: int, turn: int, size: int) -> int:
        """The node of ``turn`` after ``parent``, added if new."""
        links, at = self.equal, parent
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.lower if turn < self.turn[at] else self.higher
        links[at] = new = self._add(turn, size, parent)
        return new

    def insert(self, turns: list[int], sizes: list[int], n_convs: int, conv_id: int, ends: str) -> None:
        at = 0
        self._count(at, n_convs, conv_id)
        for turn, size in zip(turns, sizes):
            at = self._below(at, turn, size)
            self._count(at, n_convs, conv_id)
        self.ends[at] = ends

    def _count(self, at: int, n_convs: int, conv_id: int) -> None:
        self.members[at] += n_convs
        self.first[at] = min(self.first[at], conv_id)

    def path(self, turns: list[int], length: int) -> list[int]:
        """The nodes of the first ``length`` turns, from the root; none if ``length`` is -1."""
        nodes = [0]
        for turn in turns[: max(length, 0)]:
            nodes.append(self._below(nodes[-1], turn, 0))
        return nodes if length >= 0 else []


def _range_nodes(rows: pa.Table, borders: pa.Table) -> pa.Table:
    """The nodes of one range. Those that a neighbouring range has too carry keys, and figures to be summed."""
    turns = rows["turns"].to_pylist()
    values = list(zip(turns, *(rows[c].to_pylist() for c in ("sizes", "n_convs", "conv_id", "ends_sha256"))))
    in_order = sorted(range(len(turns)), key=turns.__getitem__)
    tree = TernaryTree()
    for i in _middle_first(len(in_order)):
        tree.insert(*values[in_order[i]])
    first, last = turns[in_order[0]], turns[in_order[-1]]
    before, after = borders["before"][0].as_py(), borders["after"][0].as_py()
    counted_before = tree.path(first, _shared_length(before, first))
    goes_on = tree.path(last, _shared_length(last, after))

    keys: dict[int, bytes] = {}
    for nodes in (counted_before, goes_on):
        key = hashlib.sha256()
        for node in nodes:
            if node:
                key.update(tree.turn[node].to_bytes(8, "little"))
            keys[node] = key.digest()

    n = len(tree.turn)
    own = np.ones(n, np.int64)
    own[counted_before] = 0
    members, size = np.array(tree.members), np.array(tree.size)
    saved = (members * size - own * size).tolist()
    children, leaves = [0] * n, [0] * n
    open_ended, own, parent = set(goes_on), own.tolist(), tree.parent
    for node in range(n - 1, -1, -1):
        if not tree.equal[node] and node not in open_ended:
            leaves[node] = 1
        if node:
            above = parent[node]
            children[above] += own[node]
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    above = [None, *parent[1:]]
    return pa.table(
        {
            "node": pa.array([keys.get(i) for i in range(n)], pa.binary()),
            "parent": pa.array([keys.get(p) for p in above], pa.binary()),
            "conv_id": np.array(tree.first),
            "depth": np.array(tree.depth),
            "parent_conv_id": pa.array([None if p is None or p in keys else tree.first[p] for p in above], pa.int64()),
            "n_convs": members,
            "n_children": pa.array(children, pa.int64()),
            "n_leaves": pa.array(leaves, pa.int64()),
            "saved_tokens": pa.array(saved, pa.int64()),
            "ends_sha256": pa.array([tree.ends.get(i) for i in range(n)], pa.string()),
        }
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text), the textless root included.

    ``conversations`` (conv_id) may name more conversations, which have no turns. A node
    is named by its smallest member ``conv_id`` and its ``depth``, its parent by
    ``parent_conv_id``. ``n_convs`` counts the conversations that start with it,
    ``n_leaves`` the childless nodes of its subtree, itself included. ``saved_tokens``
    sums, over the same subtree, each last text's UTF-8 bytes times the members beyond the
    first. ``ends_sha256`` digests the ids of the conversations that end there.
    """
    encoded = _encoded(turns)
    if conversations is not None:
        every = conversations.where("conv_id is not null").select("conv_id").distinct()
        none = lambda name, kind: F.coalesce(name, F.array().cast(kind)).alias(name)
        encoded = encoded.join(every, "conv_id", "full").select("conv_id", none("turns", "array<bigint>"), none("sizes", "array<int>"))
    encoded = stored(encoded.select(F.col("conv_id").cast("long"), "turns", "sizes"), "trie-conversations")
    total = encoded.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranges = -(-total // range_turns) or 1

    by_turns = ["turns", "conv_id"]
    folded = encoded.repartitionByRange(*by_turns).sortWithinPartitions(*by_turns).mapInArrow(_fold, _FOLDED)
    distinct = stored(
        folded.repartitionByRange(ranges, "turns").sortWithinPartitions(*by_turns).mapInArrow(_join_folds, _DISTINCT), "trie-ranges"
    )
    # One row per range: its neighbours' nearest conversations.
    ends = stored(distinct.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last")), "trie-borders")
    around = Window.orderBy("shard")
    borders = ends.select("shard", F.lag("last").over(around).alias("before"), F.lead("first").over(around).alias("after"))

    nodes = stored(distinct.groupBy("shard").cogroup(borders.groupBy("shard")).applyInArrow(_range_nodes, _NODES), "trie-nodes")
    crossing = stored(
        nodes.where("node is not null")
        .groupBy("node", "parent", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS], F.max("ends_sha256").alias("ends_sha256")),
        "trie-crossing",
    )
    parents = crossing.select(F.col("node").alias("parent"), F.col("conv_id").alias("crossing_parent"))
    inner = nodes.where("node is null").drop("node")
    whole = inner.unionByName(crossing.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return (
        whole.join(parents, "parent", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "crossing_parent"))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)))
        .select(*_RESULT)
    )
