"""Timestamp parsing and run-relative ages, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlens.functions.numbers import round_exact

# ISO-8601 date-time with optional fraction and optional Z / +HH:MM offset.
ISO_DATETIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?$"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text as an instant; Z or an offset is honoured, none means UTC; else NULL."""
    base = F.regexp_extract(text, ISO_DATETIME, 1)
    offset = F.regexp_extract(text, ISO_DATETIME, 3)
    norm = F.concat(base, F.when((offset == "") | (offset == "Z"), F.lit("+00:00")).otherwise(offset))
    return F.when(text.rlike(ISO_DATETIME),
                  F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))


def days_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds / 86400, as a double."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return micros / 1_000_000.0 / 86_400.0


def age_days(run_at: Column, published: Column) -> Column:
    """Age at the run in days: at least 0.1, 1 decimal; 0.0 when unknown.

    The NULL test comes first: ``greatest`` skips NULLs and would give 0.1.
    """
    days = days_between(run_at, published)
    return F.when(days.isNull(), F.lit(0.0)).otherwise(round_exact(F.greatest(days, F.lit(0.1)), 1))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_stamp(ts: Column) -> Column:
    """Sortable UTC text key of an instant: YYYYMMDDTHHMMSSZ."""
    secs = F.unix_seconds(ts)
    sod = F.pmod(secs, F.lit(86400))
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("T"),
                    F.lpad((sod / 3600).cast("int").cast("string"), 2, "0"),
                    F.lpad(((sod % 3600) / 60).cast("int").cast("string"), 2, "0"),
                    F.lpad((sod % 60).cast("string"), 2, "0"), F.lit("Z"))
