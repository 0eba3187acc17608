"""Connected components of a graph of any size, without following long chains step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import shared_root


LINKS_PER_TASK = 250_000


def _stars(edges: DataFrame, upward: bool, tasks: int) -> DataFrame:
    """Join each node's greater (``upward``) or smaller neighbours to the least node near it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = both.where(F.col("b") > F.col("a")) if upward else both
    moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upward:
        moved = moved.unionByName(least.select("a", F.col("low").alias("b")))
    return moved.where(F.col("a") != F.col("b")).coalesce(tasks).distinct().coalesce(tasks)


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and component (its least node) of every node in ``edges`` (columns a and b, of one type).

    Rounds of large and small stars shorten all paths at once until every node
    points at its component's least node, so rounds grow with the logarithm of a
    chain's length.  Each round is stored in the shared checkpoint folder.  Repeated
    edges change nothing; a node linked only to itself is its own component; rows with a null end are skipped.
    """
    shared_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a is not null and b is not null")
    alone = edges.where("a = b").select("a", "b").distinct()
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        # A task for every so many links: rounds over a small graph write few and small files.
        tasks = state[0] // LINKS_PER_TASK + 1
        links = _stars(_stars(links.coalesce(tasks), True, tasks), False, tasks).checkpoint()
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    found = links.unionByName(roots).unionByName(alone)
    return found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
