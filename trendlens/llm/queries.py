"""Jobs of ``(spark, folder)`` that run the text operators over whole stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (boilerplate, chat, contamination, language, main_text, packing, quality, similar_documents, token_counts,
                           url_rules, whitening)
from trendlens.llm.samples import fold

# Hosts and paths with their verdicts; the longest entry that covers a URL decides.
URL_LIST = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their place in 2,048-token training sequences."""
    return packing.pack(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds of its labelled rows."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_language(docs.where(~held_out))
    found = language.predict_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labelled rows."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold("doc_id", 5) == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation's training text, taken from what reads back out of it."""
    records = chat.canonical_turns(chat.conversation_records(rows))
    done = chat.format_turns(records).select("conv_id", "formatted", "loss_mask")
    read = done.select("conv_id", "formatted", chat.read_turns().alias("turns"), chat.trained_text().alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sites share."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_widespread_lines(docs).select("doc_id", "text", "removed_lines")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where the overlap is."""
    return contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.learn_scores(pages))


def similar_documents_grouped(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents.similar_groups(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four main components of every embedding, with unit variance and no correlation."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take in every stored page, judged by its URL."""
    return url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_LIST)
