"""Text expressions: title tokens, tutorial detection, shortening, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title word tokens: 3+ ASCII letters with no letter, digit or underscore of any
# script directly before or after (combining marks are not letters).
WORD_TOKEN = r"(?<![\p{L}\p{N}_])[a-z]{3,}(?![\p{L}\p{N}_])"

# Search-phrase tokens: maximal runs of Unicode letters or digits.
TERM_TOKEN = r"[\p{L}\p{N}]+"

# Substrings that mark a title as a tutorial or how-to.
TUTORIAL_MARKERS = ["tutorial", "how to", "guide", "step"]

# White space as Python's str.strip() sees it (Unicode White_Space plus the
# four information separators).
WHITE_SPACE = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

# Line breaks as Python's str.splitlines() sees them.
LINE_BREAK = "\\r\\n|[\\n\\r\\x0b\\x0c\\x1c\\x1d\\x1e\\x85\\u2028\\u2029]"

WATCH_URL_PREFIX = "https://youtube.com/watch?v="


def title_words(title: Column) -> Column:
    """Array of keyword tokens of a title, in order; NULL title gives []."""
    return F.coalesce(F.regexp_extract_all(F.lower(title), F.lit(WORD_TOKEN), 0),
                      F.array().cast("array<string>"))


def phrase_terms(text: Column) -> Column:
    """Array of search tokens (letters or digits) of lower-cased text."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TERM_TOKEN), 0),
                      F.array().cast("array<string>"))


def is_tutorial(title: Column) -> Column:
    low = F.lower(title)
    hit = None
    for marker in TUTORIAL_MARKERS:
        c = F.instr(low, marker) > 0
        hit = c if hit is None else (hit | c)
    return F.coalesce(hit, F.lit(False))


def shorten_trimmed(text: Column, n: int) -> Column:
    """Longer than n: first n characters, trailing white space removed, plus '…'."""
    return F.when(F.length(text) > n,
                  F.concat(F.regexp_replace(F.substring(text, 1, n), WHITE_SPACE + "+$", ""), F.lit("…"))
                  ).otherwise(text)


def cut_with_ellipsis(text: Column, n: int) -> Column:
    """Longer than n: first n characters plus '…' (no trimming)."""
    return F.when(F.length(text) > n, F.concat(F.substring(text, 1, n), F.lit("…"))).otherwise(text)


def age_label(age: Column) -> Column:
    """'today', 'yesterday', '{d}d ago' below 30 days, else '{d // 7}w ago'."""
    d = age.cast("bigint")  # truncates toward zero
    return (F.when(d < 1, F.lit("today"))
            .when(d == 1, F.lit("yesterday"))
            .when(d < 30, F.concat(d.cast("string"), F.lit("d ago")))
            .otherwise(F.concat(F.floor(d / 7).cast("string"), F.lit("w ago"))))


def watch_url(video_id: Column, prefix: str = WATCH_URL_PREFIX) -> Column:
    return F.concat(F.lit(prefix), video_id)


def empty_if_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(text, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
