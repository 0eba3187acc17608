"""Clean versions of stored tables that only grow, switched in one step.

A version is a folder holding all tables.  It counts from the moment a small marker file names it, which is
created last and in one step, so readers see the previous version until then and never a
part of the new one.  After a stop, the next start writes a new folder; what the stopped run left is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.schemas import RUN_KEY
from trendlens.sources.store import list_folders
from trendlens.sources.tables import read_table, table_path

GROWING = ["search_responses", "video_responses", "channel_responses", "video_snapshots"]
_MARK = "current-"


def _versions(spark: SparkSession, store: str) -> list[str]:
    """Names of the complete versions, oldest first."""
    return sorted(path.rsplit("/", 1)[1].removeprefix(_MARK) for path in list_folders(spark, f"{store}/{_MARK}*"))


def current_folder(spark: SparkSession, root: str, store: str) -> str:
    """The folder to read the growing tables from: the newest complete version, or ``root`` before the first."""
    done = _versions(spark, store)
    return f"{store}/{done[-1]}" if done else root


def superseded_folders(spark: SparkSession, store: str) -> list[str]:
    """Folders that no reader needs any more: versions older than the previous one and what stopped runs left.

    They are listed, not removed, as only the storage's owner knows when the last reader is done.
    """
    keep = _versions(spark, store)[-2:]
    newest = keep[-1] if keep else ""
    names = [path.rsplit("/", 1)[1] for path in list_folders(spark, f"{store}/version-*")]
    # A name greater than the newest version's may belong to a run that is still writing.
    return [f"{store}/{name}" for name in sorted(names) if name not in keep and name <= newest]


def compact(spark: SparkSession, root: str, store: str, tables: list[str] = GROWING) -> str:
    """Write every distinct row of ``tables`` once as a new version in ``store``; returns its folder.

    Rows equal in all columns are repeats; all others stay as they are.  Rows are laid out by run, so readers of
    a few runs skip the rest.  Loads into the current version must wait until the switch.
    """
    source = current_folder(spark, root, store)
    name = f"version-{len(_versions(spark, store)) + 1:06d}-{uuid.uuid4().hex}"
    for table in tables:
        rows = read_table(spark, source, table).distinct()
        finer = [c for c in ("video_id", "fetch_seq", "response_id") if c in rows.columns][:1]
        rows.repartitionByRange("run_at", "niche", *finer).sortWithinPartitions("run_at", "niche", *finer).write.parquet(table_path(f"{store}/{name}", table))
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/{_MARK}{name}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return f"{store}/{name}"


def rows_per_run(spark: SparkSession, folder: str, name: str, tables: list[str] = GROWING) -> DataFrame:
    """Rows of each table and run in a folder, as ``name``."""
    counts = [read_table(spark, folder, t).groupBy(*RUN_KEY).agg(F.count("*").alias(name)).select(F.lit(t).alias("table_name"), "*") for t in tables]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
