"""Which URLs to take in: a list of hosts and paths, and rules learned from what the list decides.

A list entry such as ``example.com/de/`` covers its host with all subdomains and every path that
begins with its own; the longest entry that fits decides.  For the URLs that no entry covers,
frequent-pattern mining finds combinations of words in URLs (host labels and path pieces) that
nearly always go with blocked ones.  A URL that holds all words of such a combination is blocked too.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.session import shared_root

MIN_SUPPORT = 0.001
MIN_URLS = 10
MIN_CONFIDENCE = 0.9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path after it.  Both are
    empty for a null or a URL without ``://``."""
    part = lambda i: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def listed_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (host, then path from its first slash on) that covers a URL, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def url_words() -> Column:
    return F.array_distinct(F.concat(_words(F.col("host")), _words(F.col("path"))))


def matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of ``urls`` (id, words) and ``rules`` (rule, needs, rarest) where the URL has all words that the rule needs.

    A rule is indexed by its rarest word alone, so a URL meets only rules that it could fulfil.
    """
    seen = urls.select("id", "words", F.explode("words").alias("rarest"))
    return seen.join(rules, "rarest").where(F.size(F.array_except("needs", "words")) == 0).select("id", "rule", "needs")


def _telling(counts: DataFrame, smaller: DataFrame) -> DataFrame:
    """``counts`` (needs, urls, blocked) of those combinations that fit fewer URLs than each ``smaller`` one that lacks one word."""
    parts = counts.select("*", F.explode(F.transform("needs", lambda w: F.array_remove("needs", w))).alias("part"))
    parts = parts.join(smaller.select(F.col("needs").alias("part"), F.col("urls").alias("more")), "part").where("more > urls")
    return parts.groupBy(*counts.columns).count().where(F.col("count") == F.size("needs")).drop("count")


def learn_rules(urls: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Word combinations of ``urls`` (host, path, blocked) that go with blocked ones: rule, needs, rarest, confidence.

    A combination must occur in ten blocked URLs, and in as many as ``min_support`` of all URLs; its confidence is the
    share of blocked URLs among all that hold it, where a URL not known to be blocked counts as harmless.  A rule that holds
    a smaller one is left out, as it decides nothing more.

    All words of a URL count.  Combinations grow by one word at a time, and only from those that are no rules yet and whose
    every word makes a difference: a long phrase that many URLs share would otherwise have 2^n combinations.
    """
    shared_root(urls.sparkSession)
    least = max(MIN_URLS, math.ceil(min_support * urls.count()))
    held = urls.select(F.monotonically_increasing_id().alias("url"), "blocked", url_words().alias("words"))
    held = held.select("url", "blocked", F.explode("words").alias("word")).select("url", "blocked", F.array("word").alias("needs")).checkpoint()
    levels = []
    while True:
        counts = held.groupBy("needs").agg(F.count("*").alias("urls"), F.count_if("blocked").alias("blocked")).where(F.col("blocked") >= least)
        counts = (_telling(counts, unsure) if levels else counts).withColumn("confidence", F.col("blocked") / F.col("urls")).checkpoint()
        levels.append(counts)
        unsure = counts.where(F.col("confidence") < min_confidence)
        if unsure.isEmpty():
            break
        # Two combinations of a URL that differ only in their last word make the next larger one.
        kept = held.join(unsure.select("needs"), "needs", "left_semi")
        kept = kept.select("url", "blocked", F.slice("needs", 1, len(levels) - 1).alias("head"), F.element_at("needs", -1).alias("last"))
        held = kept.join(kept.select("url", "head", F.col("last").alias("next")), ["url", "head"]).where("last < next")
        held = held.select("url", "blocked", F.concat("head", F.array("last", "next")).alias("needs")).checkpoint()
    found = reduce(DataFrame.unionByName, levels).where(F.col("confidence") >= min_confidence)
    found = found.select(F.array_join("needs", " ").alias("rule"), "needs", "confidence")
    often = levels[0].select(F.col("needs")[0].alias("word"), "urls")
    by_word = found.select("rule", F.explode("needs").alias("word")).join(often, "word")
    rarest = by_word.groupBy("rule").agg(F.min(F.struct("urls", "word"))["word"].alias("rarest"))
    return found.join(rarest, "rule").select("rule", "needs", "rarest", "confidence").checkpoint()


def judge_urls(pages: DataFrame, listed: dict[str, str], url_column: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (the list entry that decides, or null), verdict (``allow`` or ``block``) and
    learned_rule (the words that block a URL outside the list, or null).

    ``listed`` maps entries to verdicts.  Equal URLs get equal verdicts; a null or broken URL has an empty host and path, and is
    allowed unless the list says otherwise.  Earlier columns of the new names are replaced.
    """
    host, path = host_and_path(F.col(url_column).cast("string"))
    rows = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict", "learned_rule")
    rows = rows.withColumn("rule", listed_rule(F.col("host"), F.col("path"), list(listed)))
    decided = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in listed.items()], F.lit(None).cast("string"))
    # Each host and path is learned from and looked up once, however often it is repeated.
    urls = rows.select("host", "path", "rule", decided.alias("verdict")).distinct()
    rules = learn_rules(urls.select("host", "path", F.coalesce(F.col("verdict") == "block", F.lit(False)).alias("blocked")))
    unlisted = urls.where("rule is null").select(F.struct("host", "path").alias("id"), url_words().alias("words"))
    blocked = matches(unlisted, rules).groupBy("id").agg(F.min("rule").alias("learned_rule"))
    blocked = blocked.select(F.col("id.host").alias("host"), F.col("id.path").alias("path"), "learned_rule")
    verdict = F.coalesce(decided, F.when(F.col("learned_rule").isNotNull(), "block").otherwise("allow"))
    return rows.join(blocked, ["host", "path"], "left").withColumn("verdict", verdict).select(*rows.columns, "verdict", "learned_rule")
