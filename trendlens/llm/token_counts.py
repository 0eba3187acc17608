"""Tokens per document, without building id lists."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from trendlens.llm.pieces import piece_table, tokenizer_file
from trendlens.llm.words import text_bytes, text_slices

TOKEN_LIMIT = 1024


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every text.

    Each worker runs the tokenizer once per distinct pre-token and sums the
    counts over each text's pre-tokens; nothing is shuffled.  A null text counts as
    empty (0 tokens); null ids and repeated rows are kept as they are.
    """
    path = tokenizer or tokenizer_file()

    def count(batches):
        table = piece_table(path)
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                sizes = text_bytes(texts)[1]
                tokens = table.count(texts.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(sizes[1:] - sizes[:-1]),
                     pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    narrow = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return narrow.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
