"""Number parsing, rounding and formatting as column expressions.

Two roundings are in use.  ``round_exact`` rounds the exact binary value of a
double to n decimals (2.675 is stored just below 2.675, so it gives 2.67);
``round_half_even`` rounds to a whole number with ties to even.  Both stay
JVM-side: ``format_number`` formats the exact binary value with half-even
rounding, which is what exact-value rounding means for doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, point and exponent ("12", "-3", "564.7", "3.6e+05").
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(text: Column) -> Column:
    """Space-trimmed decimal text as a double; NULL for anything else (NaN, n/a, '')."""
    s = F.trim(text)
    return F.when(s.rlike(NUMBER_TEXT), s.try_cast("double"))


def count_value(text: Column) -> Column:
    """A count cell: number truncated toward zero; bad or missing text gives 0."""
    return F.coalesce(parse_number(text).try_cast("bigint"), F.lit(0).cast("bigint"))


def age_value(text: Column) -> Column:
    """An age cell: the number itself; bad or missing text gives 1.0."""
    return F.coalesce(parse_number(text), F.lit(1.0))


def known_integer(text: Column) -> Column:
    """Payload count text read as an integer (decimal digits only); else NULL."""
    s = F.trim(text)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("bigint"))


def integer_text(text: Column) -> Column:
    """Payload count text read as an integer (decimal digits only); else 0."""
    return F.coalesce(known_integer(text), F.lit(0).cast("bigint"))


def round_exact(x: Column, decimals: int) -> Column:
    """Round the exact binary value of a double to ``decimals`` places."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "").cast("double")


def round_half_even(x: Column) -> Column:
    """Nearest whole number, ties to even, as bigint."""
    return F.rint(x).cast("bigint")


def mean_of_hundredths(rate: Column) -> Column:
    """Aggregate: exact mean of 2-decimal rates, rounded half to even to 2 decimals.

    Summing integer hundredths keeps the sum exact and independent of the
    order partial sums are combined in.
    """
    hundredths = F.round(rate * 100).cast("bigint")
    return F.bround(F.try_divide(F.sum(hundredths), F.count(hundredths)), 0) / 100.0


def with_commas(n: Column) -> Column:
    """Integer with comma thousands separators ('1,234,567')."""
    return F.format_number(n.cast("bigint"), 0)


def fixed_decimals(x: Column, decimals: int) -> Column:
    """Text of x with exactly ``decimals`` places, exact-value rounding, no separators."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def shortest_decimal(x: Column) -> Column:
    """Shortest decimal text of a double, at least one decimal ('4.5', '12.0', '0.12')."""
    # From ten million on, plain casting gives an exponent.
    plain = F.regexp_replace(x.cast("decimal(38,6)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(F.abs(x) >= 1e7, plain).otherwise(x.cast("string"))


def compact_count(n: Column) -> Column:
    """Compact views: '1.2M' from a million, '12K' from a thousand, else the digits."""
    v = n.cast("double")
    return (F.when(n >= 1_000_000, F.concat(fixed_decimals(v / 1_000_000, 1), F.lit("M")))
            .when(n >= 1_000, F.concat(fixed_decimals(v / 1_000, 0), F.lit("K")))
            .otherwise(n.cast("string")))
