"""The tree of beginnings that conversations share, and the words saved by storing each beginning once.

Conversations are sorted by their turns, so those with a common beginning are neighbours,
and the depth to which neighbours agree tells where their branches part.  A union-find
joins neighbours in order of falling depth: each merge creates the node in which two branches
meet.  This is done for one block of conversations at a time.  What a block knows
of nodes that reach beyond it is contracted to one row per node and merged with the other blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import job_dir, shared_root

BLOCK_ROWS = 4096
WORD = r"[^\x20\x09-\x0D]+"
_TURN = 16
_PARTS = pa.schema([("block", pa.int64()), ("key", pa.binary()), ("up", pa.binary()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                    ("depth", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                    ("shared_words", pa.int64()), ("words_before", pa.int64()), ("ends", pa.string())])
_PARTS_DDL = ("block long, key binary, up binary, conv_id long, parent_conv_id long, depth long, n_convs long, n_children long, "
              "n_leaves long, shared_words long, words_before long, ends string")


def turn_paths(conversations: DataFrame) -> DataFrame:
    """conv_id, path (16 bytes of hash for each turn) and words of each turn."""
    filled = lambda t, name: F.coalesce(t[name].cast("string"), F.lit(""))
    digest = lambda t: F.md5(F.concat(F.length(filled(t, "role")).cast("string"), F.lit(":"), filled(t, "role"), filled(t, "text")))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(filled(t, "text"), F.lit(WORD)).cast("long")).alias("words"))


def common_turns(one: bytes, other: bytes) -> int:
    """How many turns two paths have in common from the start."""
    if one == other:
        return len(one) // _TURN
    at = 0
    while at < len(one) and one[at:at + _TURN] == other[at:at + _TURN]:
        at += _TURN
    return at // _TURN


@dataclass(slots=True)
class Branch:
    """Neighbouring conversations that agree up to ``depth``, and what is known of the node there."""
    first: int
    last: int
    depth: int
    least: int
    leaves: int
    ends: list[int]
    members: int = 1
    children: int = 0
    shared: int = 0
    waiting: list[int] = field(default_factory=list)


def _prefix_keys(path: bytes) -> list[bytes]:
    digest = hashlib.md5()
    keys = [digest.digest()]
    for at in range(0, len(path), _TURN):
        digest.update(path[at:at + _TURN])
        keys.append(digest.digest())
    return keys


def block_nodes(block: int, ids: list[int], paths: list[bytes], words: list[list[int]], agreed: int, ended: bool) -> pa.RecordBatch:
    """All nodes of some sorted conversations.

    The first of them agrees with its predecessor in ``agreed`` turns (-1: it has none), and
    the predecessor ends there if ``ended``.  A node that may reach beyond the block has a key, and its
    ``ends`` are ids instead of their hash.
    """
    n = len(ids)
    length = [len(p) // _TURN for p in paths]
    sums = [list(accumulate(w, initial=0)) for w in words]
    agree = [common_turns(a, b) for a, b in zip(paths, paths[1:])]
    open_left, open_right = _prefix_keys(paths[0]), _prefix_keys(paths[-1])
    branches = [Branch(i, i, length[i], ids[i], int(i == n - 1 or agree[i] < length[i]), [ids[i]]) for i in range(n)]
    group = list(range(n))
    rows: list[tuple] = []
    parent: list[int] = []

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def climb(branch: Branch, depth: int) -> None:
        """Finish the nodes of a branch below ``depth``; each is the only child of the next."""
        while branch.depth > depth:
            d = branch.depth
            continued = branch.first == 0 and d <= agreed
            key = open_left[d] if branch.first == 0 else open_right[d] if branch.last == n - 1 else None
            listed = ",".join(map(str, branch.ends))
            for child in branch.waiting:
                parent[child] = len(rows)
            branch.waiting = [len(rows)]
            rows.append((key, branch.least, d, branch.members, branch.children - (continued and d < agreed), branch.leaves - (continued and ended),
                         branch.shared + (sums[0][agreed] if continued else 0), sums[branch.first][d - 1] if d else 0,
                         listed if key else hashlib.sha256(listed.encode()).hexdigest()))
            parent.append(-1)
            branch.depth, branch.children, branch.ends = d - 1, 1, []

    for i in np.argsort(-np.array(agree, np.int64), kind="stable").tolist():
        left, right = find(i), find(i + 1)
        one, other = branches[left], branches[right]
        climb(one, agree[i])
        climb(other, agree[i])
        one.last, one.least = other.last, min(one.least, other.least)
        one.members += other.members
        one.leaves += other.leaves
        one.children += other.children
        one.shared += other.shared + sums[i][agree[i]]
        one.ends += other.ends
        one.waiting += other.waiting
        group[right] = left
    climb(branches[find(0)], -1)

    key, least, depth, members, children, leaves, shared, before, ends = (list(c) for c in zip(*rows))
    above = [(None, None) if p < 0 else (key[p], None if key[p] else least[p]) for p in parent]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        [[block] * len(rows), key, [a for a, _ in above], least, [p for _, p in above], depth, members, children, leaves, shared, before, ends],
        _PARTS.types)], schema=_PARTS)


def _borders(ranged: DataFrame) -> dict[int, tuple[int, bool]]:
    """For each partition, how many turns its first path shares with the last one before it, and whether
    that one ends there: two small numbers for each partition."""
    def outermost(batches):
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = batch.column(0)[0].as_py() if first is None else first
                last = batch.column(0)[-1].as_py()
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([first]), pa.array([last])], ["part", "first", "last"])

    def compare(batches):
        for batch in batches:
            part, first, before = (c.to_pylist() for c in batch.columns)
            agreed = [common_turns(a, b) for a, b in zip(before, first)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(agreed, pa.int64()), pa.array([a * _TURN == len(b) for a, b in zip(agreed, before)])],
                                             ["part", "agreed", "ended"])

    ends = ranged.select("path").mapInArrow(outermost, "part long, first binary, last binary")
    paired = ends.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("before")).where("before is not null")
    return {r.part: (r.agreed, r.ended) for r in paired.mapInArrow(compare, "part long, agreed long, ended boolean").collect()}


def _joined_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the parts of each key's list in order, without holding the list."""
    current, digest = None, None
    row = lambda: pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])
    for batch in batches:
        for key, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != current:
                if current is not None:
                    yield row()
                current, digest = key, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
    if current is not None:
        yield row()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations (conv_id, turns: array of role and text) as a node.

    Columns: conv_id (least member), depth (turns), parent_conv_id, n_convs (members), n_children, n_leaves
    (childless nodes below, or the node itself), saved_tokens (words not stored again in its subtree, as n_convs - 1
    times the words of each node's last turn) and ends_sha256 (hash of the ids that end there, ascending,
    joined by commas).  The root has depth 0 and no parent.

    Null roles, texts and turn lists count as empty; a conversation without turns belongs to
    the root alone.  Rows without conv_id are left out; a repeated conv_id counts each time.  An empty table has no nodes.
    """
    spark = conversations.sparkSession
    shared_root(spark)
    # Copies are ordered by id too, so that even a third of all rows being one conversation fills many partitions.
    ranged = turn_paths(conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    borders = _borders(ranged)

    def grow(batches):
        part = TaskContext.get().partitionId()
        (agreed, ended), before, block = borders.get(part, (-1, False)), None, part << 32
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                ids, paths, words = (c.to_pylist() for c in batch.slice(at, BLOCK_ROWS).columns)
                if before is not None:
                    agreed = common_turns(before, paths[0])
                    ended = agreed * _TURN == len(before)
                yield block_nodes(block, ids, paths, words, agreed, ended)
                before, block = paths[-1], block + 1

    stored = job_dir(spark, "conversation_trie")
    ranged.mapInArrow(grow, _PARTS_DDL).write.parquet(stored)
    parts = spark.read.parquet(stored)

    reaching = parts.where("key is not null")
    total = lambda name: F.sum(name).alias(name)
    merged = reaching.groupBy("key").agg(F.max("up").alias("up"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), total("n_convs"),
                                         total("n_children"), total("n_leaves"), total("shared_words"), F.max("words_before").alias("words_before"))
    listed = reaching.where("ends <> ''").select("key", "ends", F.substring_index("ends", ",", 1).cast("long").alias("from"))
    hashes = listed.repartition("key").sortWithinPartitions("key", "from").select("key", "ends").mapInArrow(_joined_hashes, "key binary, ends_sha256 string")
    merged = merged.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    above = merged.select(F.col("key").alias("up"), F.col("conv_id").alias("above"))

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               (F.col("shared_words") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens"), "ends_sha256"]
    outer = merged.join(above, "up", "left").withColumnRenamed("above", "parent_conv_id")
    # Parents that reach beyond a block are looked up block by block, so the root is no hot key.
    asked = reaching.select("block", F.col("key").alias("up")).join(above, "up")
    inner = parts.where("key is null").withColumnRenamed("ends", "ends_sha256").join(asked, ["block", "up"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return outer.select(*columns).unionByName(inner.select(*columns))
