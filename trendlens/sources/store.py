"""Run-partitioned tables on shared storage: write, replace runs, append new versions of rows.

Tables are partitioned by ``niche`` and ``run_id`` (the run's UTC stamp), so
rewriting a run replaces only its own folder (dynamic partition overwrite)
and readers that filter on a run prune every other folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendlens.functions.time import utc_stamp
from trendlens.operators.current import latest_per_key

PARTITIONS = ["niche", "run_id"]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds any entry other than hidden or marker files."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def list_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, from folder listings alone."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [st.getPath().toString() for st in found or []]


def with_run_id(df: DataFrame) -> DataFrame:
    return df.withColumn("run_id", utc_stamp(F.col("run_at")))


def write_runs(df: DataFrame, path: str, sort: list | None = None, fmt: str = "parquet",
               mode: str = "overwrite", **options) -> None:
    """Write ``df`` partitioned by run, replacing only the runs it holds (or adding to them with ``mode="append"``).

    Rows are range-partitioned on the run keys first, so each task writes a
    few runs (few files per run) and a very large run is split over tasks.
    """
    df = with_run_id(df) if "run_id" not in df.columns else df
    # A finer last key lets many tasks share one run.
    finer = [F.col(c) for c in ("video_id", "channel_id", "channel_title", "word") if c in df.columns][:1]
    order = [F.col("niche"), F.col("run_id")] + (sort or finer)
    df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS)
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)


def read_runs(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet",
              **options) -> DataFrame:
    """Read a run-partitioned table; ``run_id`` stays available for pruning."""
    r = spark.read.format(fmt)
    for k, v in options.items():
        r = r.option(k, v)
    # Folder names are text: a niche named 2024 stays one.
    schema = schema or r.load(path).schema
    fields = [f for f in schema.fields if f.name not in PARTITIONS]
    r = r.schema(StructType(fields + [StructField("niche", StringType()), StructField("run_id", StringType())]))
    return r.load(path)


def touched_runs(spark: SparkSession, path: str, batch: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Rows of the run-partitioned table at ``path`` for the runs present in ``batch``.

    The batch's first and last run become a partition filter, so folders outside
    that span are not read; the semi join then keeps exactly the batch's runs.
    """
    runs = with_run_id(batch.select("niche", "run_at")).select(*PARTITIONS).distinct()
    first, last = runs.agg(F.min("run_id"), F.max("run_id")).first()
    return read_runs(spark, path, schema).where(F.col("run_id").between(F.lit(first), F.lit(last))).join(runs, PARTITIONS, "left_semi")


def append_latest(incoming: DataFrame, path: str, keys: list[str], order: list[str]) -> None:
    """Add to the run-partitioned table at ``path`` the row of each key greatest by ``order``.

    Stored files are never replaced, so a stop at any moment loses nothing, and a
    batch added twice changes no result: ``read_latest`` settles which row counts.
    """
    write_runs(latest_per_key(incoming, keys, order), path, mode="append")


def read_latest(stored: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each key greatest by ``order`` among all that were appended."""
    return latest_per_key(stored.drop("run_id"), keys, order)


def write_days(df: DataFrame, path: str) -> None:
    """Write a small per-run report table partitioned by UTC run day (all niches of a day
    in one folder), replacing only the days ``df`` holds.

    Report tables hold a bounded number of rows per run, so a day folder stays
    small at any catalogue size while a full rebuild writes one folder per day.
    """
    from trendlens.functions.time import utc_date
    dated = df.withColumn("run_date", F.date_format(utc_date(F.col("run_at")), "yyyy-MM-dd"))
    order = [F.col(c) for c in ("run_date", "niche", "run_at", "video_id") if c in dated.columns]
    dated.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite") \
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
