"""Report files per run: headed UTF-8 CSV and JSON documents, read back with declared schemas.

Timestamps are written and read with an explicit UTC offset, so files mean
the same instant whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.schemas import RAW_COLUMNS
from trendlens.sources.store import PARTITIONS, path_exists, read_runs, write_runs

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}
CSV_READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST")


def run_at_from_id() -> F.Column:
    """The run instant encoded in a run folder name (YYYYMMDDTHHMMSSZ)."""
    return F.to_timestamp(F.col("run_id"), "yyyyMMdd'T'HHmmssX")


def write_run_csv(df: DataFrame, path: str) -> None:
    """Write one headed CSV folder per run, replacing only the runs in ``df``."""
    write_runs(df, path, fmt="csv", **CSV_OPTIONS)


def read_run_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read run CSV folders with ``schema`` (its non-partition columns, in file order)."""
    return read_runs(spark, path, schema, fmt="csv", **CSV_READ_OPTIONS)


def write_run_json(df: DataFrame, path: str) -> None:
    write_runs(df, path, fmt="json", timestampFormat=TIMESTAMP_FORMAT, ignoreNullFields="true")


def read_run_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read run JSON documents; a location with no documents gives zero rows."""
    if not path_exists(spark, path):
        fields = [f for f in schema.fields if f.name not in PARTITIONS]
        full = T.StructType(fields + [T.StructField("niche", T.StringType()), T.StructField("run_id", T.StringType())])
        return spark.createDataFrame([], full)
    return read_runs(spark, path, schema, fmt="json", timestampFormat=TIMESTAMP_FORMAT)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """The twelve report columns, as text, of an ordinary headed CSV file (or a folder of them).

    Columns are found by header name, in any order, and others are left out.  Text is kept exactly;
    only empty cells become NULL.  Fails when the file or one of the columns is missing.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"report file not found: {path}")
    # Told to find line ends itself, the reader would change those inside cells.
    rows = spark.read.options(**dict(CSV_READ_OPTIONS, enforceSchema="false", lineSep="\n")).csv(path)
    if rows.columns:
        # With Windows line ends, the last cell of a line keeps half of one.
        rows = rows.toDF(*[c.rstrip("\r") for c in rows.columns])
        last = rows.columns[-1]
        rows = rows.withColumn(last, F.regexp_replace(F.col(f"`{last}`"), r"\r\z", ""))
    missing = [c for c in RAW_COLUMNS if c not in rows.columns]
    if missing:
        raise ValueError(f"report file {path} has no column {', '.join(missing)}")
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS])
