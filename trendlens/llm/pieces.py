"""Token counts and ids of texts from a table of distinct pre-tokens.

A byte-level BPE file splits text into pre-tokens before it merges bytes, so
each distinct pre-token needs the tokenizer once; texts then only look up
counts or ids.  The split itself is vectorised over code points; the class of
every code point (letter, number, blank, other) is read off the tokenizer, so
both always agree.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from trendlens.llm.words import mix, span_hashes

LETTER, NUMBER, BLANK, OTHER = range(4)
MOST_PIECES = 3_000_000
# Endings that the split pattern keeps together with their apostrophe.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceTable:
    """Distinct pre-tokens seen by this worker with their token counts and, if kept, ids.

    The table starts anew at ``MOST_PIECES`` entries, which bounds its memory
    and changes no result.
    """

    def __init__(self, path: str, keep_ids: bool):
        self.library = Tokenizer.from_file(path)
        self.keep_ids = keep_ids
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items() if t.special}
        self.classes = self._classes()
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.places = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _classes(self) -> np.ndarray:
        """The tokenizer's class of every code point, read off how it splits all of them in a row."""
        split = self.library.pre_tokenizer.pre_tokenize_str
        classes = np.full(0x110000, OTHER, np.uint8)
        points = [*range(0x21, 0xD800), *range(0xE000, 0x110000)]
        for _, (a, b) in split("".join(map(chr, points))):
            char = chr(points[a])
            kind = next((k for k, near in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(split(near + char)) == 1), BLANK)
            classes[points[a]:points[b - 1] + 1] = kind
        classes[[0x20, *range(0x09, 0x0E)]] = BLANK
        return classes

    def _starts(self, codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where pre-tokens start; ``edges`` are the starts of the texts and the total length."""
        kind = self.classes[codes]
        start = np.ones(len(codes) + 3, bool)
        n = len(codes)
        first = np.zeros(n + 1, bool)
        first[edges] = True
        joined = (codes[:-1] == 0x20) & (kind[1:] != BLANK)
        start[1:n] = (kind[1:] != kind[:-1]) & ~joined
        # The last blank before other text stands alone or joins that text.
        start[:n - 1] |= (kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~first[1:n]
        start[:n] |= first[:n]
        quotes = np.flatnonzero((codes == 0x27) & start[:n])
        if len(quotes):
            limit = edges[np.searchsorted(edges, quotes, "right")]
            padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
            one, two = padded[quotes + 1], padded[quotes + 2]
            size = np.where(np.isin(one, [ord(c) for c in SHORT_ENDINGS]) & (quotes + 1 < limit), 2, 0)
            for a, b in LONG_ENDINGS:
                size[(one == ord(a)) & (two == ord(b)) & (quotes + 2 < limit)] = 3
            quotes, size = quotes[size > 0], size[size > 0]
            start[quotes + 1] = False
            start[quotes + size] = True
        return np.flatnonzero(start[:n])

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        encoded = self.library.encode_batch_fast(texts, add_special_tokens=False)
        counts = np.array([len(x) for x in encoded], np.int64)
        if len(self.keys) + len(keys) > MOST_PIECES:
            self._clear()
        places = len(self.ids) + np.cumsum(counts) - counts
        if self.keep_ids:
            self.ids = np.concatenate([self.ids, np.array([i for x in encoded for i in x.ids], np.uint32)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.places = np.concatenate([self.places, places])[order]

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of this table for every pre-token of every text (-1 - id for a special token), and
        the text it belongs to."""
        parts, owner, gaps = texts, np.arange(len(texts)), []
        if any(s in t for s in self.special for t in texts):
            parts, owner, gaps = [], [], []
            for i, text in enumerate(texts):
                rest = [text]
                for s, token in self.special.items():
                    rest = [y for x in rest for y in (_between(x.split(s), token) if isinstance(x, str) else [x])]
                for x in rest:
                    if isinstance(x, str):
                        parts.append(x)
                        owner.append(i)
                    else:
                        gaps.append((len(parts), i, x))
            owner = np.array(owner)
        whole = "".join(parts)
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(codes):
            rows, texts_of, part_of = (np.zeros(0, np.int64) for _ in range(3))
        else:
            edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            start = self._starts(codes, edges)
            end = np.append(start[1:], len(codes))
            found = span_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), start, end)
            keys, first, back = np.unique(found, return_index=True, return_inverse=True)
            known = self._rows(keys) >= 0
            if not known.all():
                if len(self.keys) + (~known).sum() > MOST_PIECES:
                    self._clear()
                    known[:] = False
                new = first[~known]
                self._learn(keys[~known], [whole[a:b] for a, b in zip(start[new].tolist(), end[new].tolist())])
            rows = self._rows(keys)[back]
            part_of = np.searchsorted(edges, start, "right") - 1
            texts_of = owner[part_of]
        if gaps:
            places = np.searchsorted(part_of, [g[0] for g in gaps])
            rows = np.insert(rows, places, [-1 - g[2] for g in gaps])
            texts_of = np.insert(texts_of, places, [g[1] for g in gaps])
        return rows, texts_of

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        rows, owner = self._look_up(texts)
        sizes = np.ones(len(rows), np.int64)
        sizes[rows >= 0] = self.counts[rows[rows >= 0]]
        return np.bincount(owner, sizes, len(texts)).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin."""
        rows, owner = self._look_up(texts)
        special = rows < 0
        ids = np.concatenate([self.ids, (-1 - rows[special]).astype(np.uint32)])
        sizes, places = np.ones(len(rows), np.int64), np.zeros(len(rows), np.int64)
        sizes[~special], places[~special] = self.counts[rows[~special]], self.places[rows[~special]]
        places[special] = len(self.ids) + np.arange(special.sum())
        ends = np.cumsum(sizes)
        take = np.repeat(places - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return ids[take], np.concatenate([[0], np.cumsum(np.bincount(owner, sizes, len(texts)).astype(np.int64))])


def _between(parts: list[str], token: int) -> list:
    return [x for p in parts for x in (token, p)][1:]


@lru_cache(maxsize=2)
def piece_table(path: str, keep_ids: bool = False) -> PieceTable:
    """This worker's table for a tokenizer file, reused by its later tasks."""
    return PieceTable(path, keep_ids)
