"""Bounded samples of labelled rows to fit models on, and the fold a row belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows: those whose keys hash lowest, so the choice doesn't depend on row order."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)


def texts_of(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``sample`` (doc_id and labels, bounded by its maker) with each document's text."""
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
