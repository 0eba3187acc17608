"""Remove lines that many sites share, such as notices, menus and copied passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.session import shared_root

MIN_SITES = 10
SKETCH_BITS = 12
# Estimates this close to the threshold are counted exactly; four times the sketch's standard error.
MARGIN = 0.07
PARTS = 16
_BLANKS = " \t\n\v\f\r"


def _line_key(line: Column) -> Column:
    """128 bits of hash of a line without outer blanks; null for a blank line."""
    bare = F.btrim(line, F.lit(_BLANKS))
    return F.when(bare != "", F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit("line"), bare).alias("b")))


def lines(docs: DataFrame) -> DataFrame:
    """Key, site and doc_id of every line that isn't blank; a null source is a site of its own."""
    site = F.coalesce(F.col("source").cast("string"), F.lit(""))
    each = docs.select("doc_id", site.alias("site"), F.explode(F.split("text", "\n")).alias("line"))
    return each.select("doc_id", "site", _line_key(F.col("line")).alias("key")).where("key is not null")


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines found on at least ``min_sites`` sites, with the least doc_id that holds each.

    One mergeable sketch per line estimates its sites in a single aggregation;
    only lines near the threshold are counted exactly, from distinct (line, site) pairs.
    """
    shared_root(docs.sparkSession)
    found = lines(docs)
    spread = found.groupBy("key").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.min("doc_id").alias("first_id"))
    spread = spread.select("key", "first_id", F.hll_sketch_estimate("sites").alias("sites")).where(
        F.col("sites") >= min_sites * (1 - MARGIN) - 1)
    spread = spread.checkpoint()
    sure = F.col("sites") > min_sites * (1 + MARGIN) + 1
    near = spread.where(~sure)
    # A line counts once per site before it meets the list, however many documents hold it.
    exact = (found.select("key", "site").distinct().join(near.select("key"), "key", "left_semi")
             .groupBy("key").count().where(F.col("count") >= min_sites).select("key"))
    return spread.where(sure).select("key", "first_id").unionByName(near.join(exact, "key").select("key", "first_id"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with ``text`` cleared of widespread lines, and ``removed_lines``, their number.

    The document with the least doc_id that holds a line keeps it, so nothing
    is lost from the corpus as a whole.  No row is dropped: a document may end
    up empty.  Null texts stay null; rows without a doc_id stay as they are.
    """
    # The short list of shared lines goes to every part of the documents, so one common line fills no task by itself.
    shared = widespread_lines(docs, min_sites).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    found = lines(docs).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    drop = (found.join(shared, ["key", "part"]).where(F.col("doc_id") > F.col("first_id"))
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))
    whole = docs.drop("removed_lines")
    rows = whole.select("doc_id", F.struct("*").alias("row")).join(drop, "doc_id", "left")
    all_lines = F.split("row.text", "\n")
    left = F.filter(all_lines, lambda line: ~F.coalesce(F.array_contains("keys", _line_key(line)), F.lit(False)))
    rows = rows.select("row", F.when(F.col("keys").isNotNull(), left).alias("left"))
    text = F.when(F.col("left").isNotNull(), F.array_join("left", "\n")).otherwise(F.col("row.text"))
    removed = F.when(F.col("left").isNotNull(), F.size(all_lines) - F.size("left")).otherwise(0)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in whole.columns], removed.alias("removed_lines"))
