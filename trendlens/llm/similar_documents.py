"""Groups of documents linked by similar five-word shingles, found exactly.

1. Every text becomes a set of shingle hashes.  Equal sets are one node.
2. Sets that could be similar share a partition signature.  Signatures that few sets
   share give candidate pairs, thinned by a bound on their difference.  Signatures that many sets
   share cost too much, and every set that has enough others skips them.  A set that hasn't pays for
   finer ones: its rarest shingles.  Only sets made almost wholly of common shingles are left; these join a hub.
3. Candidates connect nodes into families.  Inside a family, sets are compared exactly unless they are linked
   through others already.  A large family is split into blocks that all hold one set in common; across blocks
   only sets outside the family's main group are compared.
4. Links connect documents into groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.partition_signatures import signatures
from trendlens.llm.words import shingles, text_slices, words
from trendlens.operators.components import connected_components
from trendlens.session import job_dir

MANY = 16
BLOCK_NODES = 2048
TASK_SHINGLES = 1_000_000
CELL_BITS = 18
_SEEN = 200_000


def similar(common, one, other):
    """Intersection over union of at least 0.8, in whole numbers."""
    return 100 * common >= 80 * (one + other - common)


def _nodes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set; 0 for an empty one."""
    return np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes()) if b > a else 0 for a, b in zip(first[:-1].tolist(), first[1:].tolist())],
                    np.uint64).view(np.int64)


def _sketch(own: np.ndarray) -> bytes:
    """How many hashes fall into each of about n/4 cells.  The cells of two sets differ in sum by no
    more than the sets do."""
    cells = 1 << max(3, (len(own) // 4).bit_length())
    return np.minimum(np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells), 255).astype(np.uint8).tobytes()


def _may_be_similar(n: int, m: int, one: bytes, other: bytes) -> bool:
    x, y = np.frombuffer(one, np.uint8).astype(np.int32), np.frombuffer(other, np.uint8).astype(np.int32)
    cells = min(len(x), len(y))
    gap = np.abs(x.reshape(-1, cells).sum(0) - y.reshape(-1, cells).sum(0)).sum()
    return 5 * min(n, m) >= 4 * max(n, m) and 9 * gap <= n + m


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, node (null without words) and sketch of every text."""
    def describe(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                hashes, first = shingles(words(texts))
                sizes = np.diff(first)
                sketches = [_sketch(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(sizes),
                     pa.array(_nodes(hashes, first), mask=sizes == 0), pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "node", "sketch"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, node long, sketch binary")


def shared_signatures(docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that share a signature few have, and rows (signature a, node b, spare) of
    signatures that more than ``MANY`` nodes have."""
    def emit(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, texts in text_slices(batch.column("text")):
                hashes, first = shingles(words(texts))
                nodes = _nodes(hashes, first)
                new = np.zeros(len(nodes), bool)
                for i, node in enumerate(nodes.tolist()):
                    if node and node not in seen:
                        new[i] = True
                        seen.add(node)
                if len(seen) > _SEEN:
                    seen.clear()
                keep = np.repeat(new, np.diff(first))
                sizes = np.where(new, np.diff(first), 0)
                keys, of, spare = signatures(hashes[keep], np.concatenate([[0], np.cumsum(sizes)]))
                for i in range(0, len(keys), 100_000):
                    part = slice(i, i + 100_000)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(nodes[of[part]]),
                                                      pa.array(spare[part].astype(np.int32))], ["key", "node", "spare"])

    return _met(docs.mapInArrow(emit, "key long, node long, spare int"))


def _met(signed: DataFrame) -> DataFrame:
    return signed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_runs, "a long, b long, spare int, many boolean")


def hashed_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, n_shingles and hashes of some ``nodes`` (node, first_id)."""
    def collect(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                hashes, first = shingles(words(texts))
                node = batch.column("node").slice(at, len(texts))
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.binary())
                # A repeated doc_id may bring another text along.
                same = pa.array(_nodes(hashes, first) == node.to_numpy())
                yield pa.RecordBatch.from_arrays([node, pa.array(np.diff(first)), sets], ["node", "n_shingles", "hashes"]).filter(same)

    texts = docs.join(nodes.select("node", F.col("first_id").alias("doc_id")), "doc_id").select("text", "node")
    # The same text may be stored under one id more than once.
    return texts.mapInArrow(collect, "node long, n_shingles long, hashes binary").dropDuplicates(["node"])


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def common_cells(sets: DataFrame) -> np.ndarray:
    """About how many sets hold the shingles of each cell, from the cells that any task meets repeatedly."""
    def count(batches):
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for own in batch.column("hashes").to_pylist():
                np.add.at(total, _cells(np.frombuffer(own, np.uint64)), 1)
        often = np.flatnonzero(total >= 4)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(total[often])], ["cell", "n"])

    counts = np.zeros(1 << CELL_BITS, np.int64)
    for cell, n in sets.select("hashes").mapInArrow(count, "cell long, n long").groupBy("cell").sum("n").collect():
        counts[cell] = n
    return counts


def _slack(sizes):
    return sizes // 20 + 1


def shared_elements(sets: DataFrame) -> DataFrame:
    """The same rows as ``shared_signatures`` for ``sets``, with the rarest shingles of each as its signatures.

    Of n shingles a similar partner lacks n // 5 at most.  In an order that is the same for all sets, two similar ones
    therefore share one of their first n // 5 + 1 shingles, and k more of them if each gives k more; so many can be spared.
    """
    counts = common_cells(sets)

    def emit(batches):
        for batch in batches:
            out = []
            for node, raw in zip(batch.column("node").to_pylist(), batch.column("hashes").to_pylist()):
                own = np.frombuffer(raw, np.uint64)
                n = len(own)
                rarest = own[np.lexsort((own, counts[_cells(own)]))[:n // 5 + 1 + _slack(n)]]
                out.append((rarest, np.full(len(rarest), node), np.full(len(rarest), 2 * _slack(4 * n // 5))))
            if out:
                keys, nodes, spare = (np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(nodes), pa.array(spare.astype(np.int32))], ["key", "node", "spare"])

    return _met(sets.select("node", "hashes").mapInArrow(emit, "key long, node long, spare int"))


def _overspent(many: DataFrame) -> DataFrame:
    """Nodes that lose more signatures than they can spare, so they might meet a partner only there."""
    return many.groupBy("node", "spare").count().where(F.col("count") > F.shiftright("spare", 1)).select("node").distinct()


def _runs(batches):
    """Go through rows sorted by key; a run still open at a batch's end waits for the next one, unless it is long already."""
    rest = np.zeros((3, 0), np.int64)
    long_key = None
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        rows = np.concatenate([rest, rows], axis=1)
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
        rows = rows[:, new]
        if not rows.shape[1]:
            continue
        last = rows[0, -1]
        cut = int(np.searchsorted(rows[0], last))
        if rows.shape[1] - cut > MANY or last == long_key:
            yield from _run_rows(rows, long_key)
            long_key, rest = last, rows[:, :0]
        else:
            yield from _run_rows(rows[:, :cut], long_key)
            rest = rows[:, cut:]
    yield from _run_rows(rest, long_key)


def _run_rows(rows: np.ndarray, long_key: int | None):
    key, node, spare = rows
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    size = np.diff(np.append(start, len(key)))
    many = size > MANY
    if long_key is not None:
        many |= key[start] == long_key
    pairs = []
    for n in np.unique(size[~many & (size > 1)]).tolist():
        at = start[~many & (size == n)]
        pairs += [np.stack([node[at + i], node[at + j]], axis=1) for i in range(n) for j in range(i + 1, n)]
    if pairs:
        a, b = np.unique(np.concatenate(pairs), axis=0).T
        yield _run_batch(a, b, np.zeros(len(a), np.int64), False)
    inside = np.repeat(many, size)
    if inside.any():
        yield _run_batch(key[inside], node[inside], spare[inside], True)


def _run_batch(a: np.ndarray, b: np.ndarray, spare: np.ndarray, many: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(spare.astype(np.int32)), pa.array(np.full(len(a), many))],
                                      ["a", "b", "spare", "many"])


def candidate_edges(docs: DataFrame, shared: DataFrame, nodes: DataFrame, stored: str) -> DataFrame:
    """Edges (a, b) that connect, directly or through others, any two nodes that may be similar."""
    many = shared.where("many").select(F.col("a").alias("key"), F.col("b").alias("node"), "spare")
    read = docs.sparkSession.read
    hashed_sets(docs, nodes.join(_overspent(many), "node")).write.parquet(f"{stored}/crowded")
    shared_elements(read.parquet(f"{stored}/crowded")).write.parquet(f"{stored}/elements")
    finer = read.parquet(f"{stored}/elements")
    common = _overspent(finer.where("many").select(F.col("b").alias("node"), "spare"))
    exposed = many.join(common, "node").select("key", "node")
    hubs = exposed.groupBy("key").agg(F.min("node").alias("hub"))
    through_hubs = exposed.join(hubs, "key").where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()

    def thin(batches):
        for batch in batches:
            a, b, n, m, x, y = (c.to_pylist() for c in batch.columns)
            keep = pa.array([_may_be_similar(*row) for row in zip(n, m, x, y)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    side = lambda name, n, sketch: nodes.select(F.col("node").alias(name), F.col("n_shingles").alias(n), F.col("sketch").alias(sketch))
    pairs = shared.unionByName(finer).where("not many").select("a", "b").distinct().join(side("a", "n", "x"), "a").join(side("b", "m", "y"), "b")
    return pairs.select("a", "b", "n", "m", "x", "y").mapInArrow(thin, "a long, b long").unionByName(through_hubs)


def links_among(sets: list[np.ndarray], group: np.ndarray, outer: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs of sets, only as many as connect those in different groups; one of each pair is ``outer``."""
    sizes = np.array([len(x) for x in sets])
    first = np.cumsum(sizes) - sizes
    values, code = np.unique(np.concatenate(sets), return_inverse=True)
    held, open_ = np.zeros(len(values), bool), np.ones(len(sets), bool)
    group, out = group.copy(), []
    for i in range(len(sets)):
        open_[i] = False
        others = np.flatnonzero(open_ & (group != group[i]) & (outer | outer[i]) & (5 * sizes >= 4 * sizes[i]) & (4 * sizes <= 5 * sizes[i]))
        if not len(others):
            continue
        own, n = code[first[i]:first[i] + sizes[i]], sizes[others]
        held[own] = True
        start = np.cumsum(n) - n
        common = np.add.reduceat(held[code[np.repeat(first[others] - start, n) + np.arange(n.sum())]], start, dtype=np.int64)
        held[own] = False
        for j in others[similar(common, sizes[i], n)].tolist():
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                out.append((i, j))
    return out


def _block_links(frame: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, family in frame.groupby("component"):
        node = family["node"].to_numpy()
        pairs = links_among([np.frombuffer(x, np.uint64) for x in family["hashes"]], np.unique(family["label"], return_inverse=True)[1], family["outer"].to_numpy())
        out += [(node[i], node[j]) for i, j in pairs]
    return pd.DataFrame(out, columns=["a", "b"], dtype="int64")


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """``members`` with the number of blocks of their family as ``name``, from how many sets and shingles it has."""
    size = members.groupBy("component").agg(F.ceil(F.greatest(F.sum("n_shingles") / TASK_SHINGLES, F.count("*") / BLOCK_NODES)).cast("int").alias(name))
    return members.join(size, "component")


def _in_blocks(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _block_of(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")


def verified_links(docs: DataFrame, families: DataFrame, nodes: DataFrame, stored: str) -> DataFrame:
    """Node and group (component) of the nodes linked to others."""
    spark = docs.sparkSession
    hashed_sets(docs, nodes.join(families, "node")).write.parquet(f"{stored}/families")
    sets = _blocks(spark.read.parquet(f"{stored}/families").join(families, "node"), "blocks")
    columns = ["component", "node", "label", "outer", "hashes"]
    schema = "a long, b long"

    # Every block of a family also holds the family's least node, so copies of one page meet through it.
    least = F.col("node") == F.col("component")
    dealt = sets.select("component", "node", F.col("node").alias("label"), F.lit(True).alias("outer"), "hashes", "blocks", "n_shingles",
                        F.explode(F.when(least, _in_blocks("blocks")).otherwise(F.array(_block_of("blocks")))).alias("block"))
    tasks = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // TASK_SHINGLES + 1
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.col("component"))
    dealt.select(task.alias("task"), "block", *columns).groupBy("task", "block").applyInPandas(_block_links, schema).write.parquet(f"{stored}/links")
    links = spark.read.parquet(f"{stored}/links")
    groups = connected_components(links)

    # What a large family's main group doesn't hold yet is compared with all of the family.
    large = sets.where("blocks > 1").join(groups.select("node", F.col("component").alias("label")), "node", "left")
    large = large.withColumn("label", F.coalesce("label", "node"))
    main = large.groupBy("component", "label").count().groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    outside = _blocks(large.join(main, "component").where("label <> main"), "outer_blocks").select("component", "node", "label", "hashes", "blocks", "outer_blocks")
    if outside.isEmpty():
        return groups
    every = large.join(outside.select("component", "outer_blocks").distinct(), "component")
    inner = every.select(*[F.lit(False).alias(c) if c == "outer" else c for c in columns], _block_of("blocks").alias("block"), F.explode(_in_blocks("outer_blocks")).alias("outer_block"))
    outer = outside.select(*[F.lit(True).alias(c) if c == "outer" else c for c in columns], _block_of("outer_blocks").alias("outer_block"), F.explode(_in_blocks("blocks")).alias("block"))
    more = inner.unionByName(outer).groupBy("component", "block", "outer_block").applyInPandas(_block_links, schema)
    return connected_components(links.unionByName(more))


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the least doc_id reachable by links) of every document.

    Two documents link if their sets of five-word shingles have a Jaccard similarity of 0.8 or more.  A
    document without words links with none; one with a null doc_id gets the least id of its group.
    Repeated rows are kept.  Sets are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    stored = job_dir(spark, "similar_documents")
    shingle_sets(docs).write.parquet(f"{stored}/sets")
    sets = spark.read.parquet(f"{stored}/sets")
    nodes = sets.where("node is not null and doc_id is not null").groupBy("node", "n_shingles", "sketch").agg(F.min("doc_id").alias("first_id"))
    shared_signatures(docs).write.parquet(f"{stored}/shared")
    families = connected_components(candidate_edges(docs, spark.read.parquet(f"{stored}/shared"), nodes, stored))
    links = verified_links(docs, families, nodes, stored)
    grouped = nodes.select("node", "first_id").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(least, "component").select("node", "component_id")
    return sets.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of least doc_id of each group; rows without a doc_id stay."""
    groups = similar_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
