"""Pack documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.pieces import piece_table, tokenizer_file
from trendlens.llm.words import text_slices
from trendlens.session import job_dir

SEQUENCE = 2048
END_OF_DOCUMENT = 1
GROUP_PIECES = 8192

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: full sequences, then half a sequence if it fits, then the rest.

    Rests below half a sequence are small enough for first-fit decreasing to
    fill all bins but the last almost completely.
    """
    full, rest = divmod(tokens, capacity)
    half = capacity // 2
    return [capacity] * full + ([half, rest - half] if rest > half else [rest] if rest else [])


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece.  A tournament tree holds the most room left in any bin below
    each node, so the first bin with room is found in log(bins) steps."""
    order = np.argsort(-lengths, kind="stable")
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE) -> DataFrame:
    """Every document's ids (its tokens, then the end id) cut into pieces, with a checksum each."""
    path = tokenizer or tokenizer_file()

    def pieces(batches):
        table = piece_table(path, keep_ids=True)
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(at, len(texts)).to_pylist()
                ids, first = table.encode(texts.to_pylist())
                rows = []
                for i, doc_id in enumerate(doc_ids):
                    own = np.append(ids[first[i]:first[i + 1]], END_OF_DOCUMENT).astype("<u4")
                    start = 0
                    for length in cut(len(own), capacity):
                        rows.append((doc_id, start, length, zlib.crc32(own[start:start + length].data), len(own)))
                        start += length
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(pieces, PIECES)


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece with its sequence_id and its offset there (gapless from 0).

    Pieces are dealt into random groups of about ``group_pieces``, and each
    group is packed on its own, so no task grows with the corpus; a group leaves
    about one sequence partly filled.  Only piece lengths are shuffled.  A null
    or empty text is one piece holding the end id; repeated rows are packed each.
    """
    spark = docs.sparkSession
    stored = job_dir(spark, "token_pieces")
    token_pieces(docs, tokenizer, capacity).write.parquet(stored)
    found = spark.read.schema(PIECES).parquet(stored)
    groups = max(1, math.ceil(found.count() / group_pieces))
    dealt = found.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def fill(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins, offsets = first_fit_decreasing(frame["length"].to_numpy(), capacity)
        return frame.drop(columns="pack_group").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    return dealt.groupBy("pack_group").applyInPandas(fill, PIECES + ", sequence_id long, offset long")
