"""Find benchmark items that occur in documents, even with some words replaced.

A spaced seed is a mask over consecutive words: its hash covers the kept
positions only, so replaced words at the ignored ones don't hide a match.
Documents look their seed hashes up among those of the benchmark; each hit is verified
by comparing the words around it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import Words, mix, text_slices, words

ANY = 1 << 62
# Masks with the least and greatest number of words of the items they serve.  However the
# replaced words of an overlap lie, one of the masks for its item has only equal words under it.
MASKS = (("1", 1, 1), ("11", 2, 2), ("111", 3, 3),
         ("1111", 4, 10), ("11011", 4, 10), ("11101", 4, 10), ("10111", 4, 10),
         ("11111", 11, ANY), ("111011", 11, ANY), ("110111", 11, ANY), ("111101", 11, ANY), ("101111", 11, ANY))
ENOUGH_WORDS = 13
ENOUGH_SHARE = 0.8
LEAST_WORDS = 5
BLOCK_BYTES = 32_000_000
_SIEVE_BITS = 22
_COMPARED_WORDS = 1 << 21

FOUND = "doc_id long, item_id long, at_word long, overlap_words long, matched_words long"


def seed_hashes(values: np.ndarray, mask: str) -> np.ndarray:
    """The hash of ``mask`` laid at every position (across text ends too)."""
    usable = max(0, len(values) - len(mask) + 1)
    total = np.full(usable, len(mask) * 1000 + int(mask, 2), np.uint64)
    for i, keep in enumerate(mask):
        if keep == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + values[i:i + usable]
    return mix(total)


class BenchmarkIndex:
    """Seed hashes of benchmark items with the item and word each begins at."""

    def __init__(self, item_ids: list, texts: list[str]):
        found = words(pa.array(texts, pa.large_string()))
        self.item_ids, self.words, self.first = item_ids, found.hash, found.first
        sizes = np.diff(found.first)
        item = np.repeat(np.arange(len(texts)), sizes)
        self.share = np.ceil(ENOUGH_SHARE * sizes).astype(np.int64)
        self.masks, keys, places = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for mask, least, most in MASKS:
            served = (sizes >= least) & (sizes <= most)
            if not served.any():
                continue
            hashes = seed_hashes(found.hash, mask)
            inside = (item[:len(hashes)] == item[len(mask) - 1:]) & served[item[:len(hashes)]]
            self.masks.append(mask)
            keys.append(hashes[inside])
            places.append(np.flatnonzero(inside))
        keys, places = np.concatenate(keys), np.concatenate(places)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places, self.item = keys[order], places[order], item
        self.sieve = np.zeros(1 << _SIEVE_BITS, bool)
        self.sieve[self.keys >> np.uint64(64 - _SIEVE_BITS)] = True

    def search(self, texts: pa.Array):
        """(row, item, first word, overlap, matches) of the best overlap of each text and item."""
        found = words(texts)
        row = np.repeat(np.arange(len(texts)), np.diff(found.first))
        at, place = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for mask in self.masks:
            hashes = seed_hashes(found.hash, mask)
            hit = np.flatnonzero(self.sieve[hashes >> np.uint64(64 - _SIEVE_BITS)])
            hit = hit[row[hit] == row[hit + len(mask) - 1]]
            left, right = (np.searchsorted(self.keys, hashes[hit], side) for side in ("left", "right"))
            n = right - left
            at.append(np.repeat(hit, n))
            place.append(self.places[np.repeat(left - np.cumsum(n) + n, n) + np.arange(n.sum())])
        at, place = np.concatenate(at), np.concatenate(place)
        # Hits of one text and item on one diagonal are the same alignment.
        aligned = np.unique(np.column_stack([row[at], self.item[place], at - place]), axis=0)
        best = {}
        for r, item, shift, a, b in self._close(found, aligned).tolist():
            same = self.words[a:b] == found.hash[a + shift:b + shift]
            total = np.concatenate([[0], np.cumsum(np.where(same, 1, -2))])
            low = np.minimum.accumulate(total)
            end = int((total - low).argmax())
            start = int(total[:end + 1].argmin())
            matches = int(same[start:end].sum())
            if matches < min(ENOUGH_WORDS, self.share[item]) and same.sum() >= self.share[item]:
                equal = np.flatnonzero(same)
                start, end, matches = int(equal[0]), int(equal[-1]) + 1, len(equal)
            if matches >= min(ENOUGH_WORDS, self.share[item]):
                value = (matches, -(end - start), -(a + start + shift - int(found.first[r])))
                best[r, item] = max(best.get((r, item), value), value)
        return [(r, item, -v[2], -v[1], v[0]) for (r, item), v in sorted(best.items())]

    def _close(self, found: Words, aligned: np.ndarray) -> np.ndarray:
        """The alignments with enough equal words anywhere, each with the item's words it covers."""
        row, item, shift = aligned.T
        a = np.maximum(self.first[item], found.first[row] - shift)
        b = np.minimum(self.first[item + 1], found.first[row + 1] - shift)
        ends = np.cumsum(b - a)
        equal, at = np.zeros(len(aligned), np.int64), 0
        while at < len(aligned):
            done = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + _COMPARED_WORDS, "right")))
            n = (b - a)[at:stop]
            begin = np.cumsum(n) - n
            word = np.repeat(a[at:stop] - begin, n) + np.arange(n.sum())
            same = self.words[word] == found.hash[word + np.repeat(shift[at:stop], n)]
            equal[at:stop] = np.add.reduceat(same.astype(np.int64), begin)
            at = stop
        return np.column_stack([aligned, a, b])[equal >= np.minimum(ENOUGH_WORDS, self.share[item])]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that overlap in at least 13 words with few replaced
    words between, or in 80 % of the item's words: where the overlap starts, its length and matches.

    The benchmark is taken in blocks of about 32 MB of text, each compared with all
    documents, so an index always fits a worker.  Items of up to four
    words must occur unchanged; null and empty texts match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = narrow.mapInArrow(_searcher(docs, [r["item_id"] for r in rows], [r["text"] for r in rows]), FOUND)
        found = part if found is None else found.unionByName(part)
    return found


def _searcher(docs: DataFrame, item_ids: list, texts: list[str]):
    shared = docs.sparkSession.sparkContext.broadcast((item_ids, texts))

    def search(batches):
        index = BenchmarkIndex(*shared.value)
        for batch in batches:
            for at, part in text_slices(batch.column("text")):
                doc_ids = batch.column("doc_id").slice(at, len(part))
                if hits := index.search(part):
                    r, item, start, overlap, matches = zip(*hits)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.take(pa.array(r)), pa.array([index.item_ids[i] for i in item], pa.int64()),
                         *(pa.array(x, pa.int64()) for x in (start, overlap, matches))],
                        ["doc_id", "item_id", "at_word", "overlap_words", "matched_words"])

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    An overlap of fewer than ``least_words`` equal words (5) removes only a document that consists of nothing else, so an
    item such as a city's name doesn't empty the corpus.  Repeated items change nothing; rows without a doc_id stay.
    """
    found = find_contamination(docs, benchmark).groupBy("doc_id").agg(F.max("matched_words").alias("matched"))
    whole = F.regexp_count(docs["text"], F.lit(r"[^\x20\x09-\x0D]+")) == found["matched"]
    return docs.join(found, (docs["doc_id"] == found["doc_id"]) & ((found["matched"] >= least_words) | whole), "left_anti")
