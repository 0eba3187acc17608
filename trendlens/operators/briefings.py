"""Checks of written briefings before they are mailed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import LINE_BREAK, strip_space, title_words

BULLETS = (5, 7)


def briefing_check(summaries: DataFrame, keywords: DataFrame) -> DataFrame:
    """Bullet format of each briefing, and which of its day's keywords it leaves out.

    ``keywords`` holds (niche, report_date, pos, word), a few words a day.
    """
    words = keywords.groupBy("niche", "report_date").agg(F.sort_array(F.collect_list(F.struct("pos", "word")))["word"].alias("_words"))
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.transform(F.split(text, LINE_BREAK, -1), strip_space), lambda line: line != "")
    read = (summaries.join(words, ["niche", "report_date"], "left")
            .withColumn("_words", F.coalesce("_words", F.array().cast("array<string>")))
            .withColumn("_lines", lines).withColumn("_said", title_words(text))
            .withColumn("bullets", F.size(F.filter("_lines", lambda line: line.startswith("•"))).cast("bigint"))
            .withColumn("other_lines", F.size("_lines") - F.col("bullets")))
    return read.select("report_id", "niche", "report_date", "bullets", "other_lines",
                       (F.col("bullets").between(*BULLETS) & (F.col("other_lines") == 0)).alias("format_ok"),
                       F.size("_words").cast("bigint").alias("keywords"),
                       F.filter("_words", lambda word: ~F.array_contains(F.col("_said"), word)).alias("missing_words"))
