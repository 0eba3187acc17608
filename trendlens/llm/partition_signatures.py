"""Signatures that any two similar sets share, by splitting the universe of hashes into segments.

Sets with a Jaccard similarity of 0.8 or more differ in at most a ninth of the sum
of their sizes.  If a layout has more segments that hold something than that many
differences, at least one of them is equal in both sets, so its hash joins them.  Sizes
fall into bands; a set takes part in the layout of its own band and in that of the band
below, which together cover every size a partner can have.
"""

from __future__ import annotations

import numpy as np

from trendlens.llm.words import mix

EXACT, DELETIONS, SINGLE = range(3)


def band_starts(limit: int) -> np.ndarray:
    """Least set size of each band; a partner of a set is at most one band away."""
    starts = [1]
    while starts[-1] <= limit:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 5 // 4)))
    return np.array(starts)


STARTS = band_starts(1 << 40)


def most_differences(size: np.ndarray, band: np.ndarray) -> np.ndarray:
    """The most elements in which a set and a similar partner can differ if the smaller of both is in ``band``."""
    partner = np.where(size < STARTS[band + 1], size * 5 // 4, STARTS[band + 1] - 1)
    return (size + partner) // 9


def segment_counts(band: np.ndarray, level: int) -> np.ndarray:
    """Segments of a layout: a few more than needed, as some of a set's segments are empty."""
    top = STARTS[band + 1] - 1
    need = (top + top * 5 // 4) // 9 + 1
    return need * 107 // 100 + 2 if level == EXACT else need // 2 + 2


def _segments(hashes: np.ndarray, owner: np.ndarray, count: np.ndarray, salt: np.ndarray):
    """Starts, sizes, owners and hash sums of the non-empty segments; ``hashes`` are sorted by owner and value."""
    segment = ((hashes >> np.uint64(32)) * count[owner].astype(np.uint64)) >> np.uint64(32)
    change = np.ones(len(hashes), bool)
    change[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(change)
    own = owner[start]
    sums = np.add.reduceat(mix(hashes), start) if len(start) else np.zeros(0, np.uint64)
    place = mix(segment[start] + (salt[own].astype(np.uint64) << np.uint64(40)))
    return start, np.diff(np.append(start, len(hashes))), own, sums, place


def signatures(hashes: np.ndarray, first: np.ndarray):
    """(signature, set, spare) of the sets ``hashes[first[i]:first[i + 1]]``, each sorted and distinct.

    ``spare`` is twice the number of exact segments that the set can do without in that
    layout, plus one for the layout of the band below; negative if it had too few.

    Most sets need only one hash per segment.  A set with too few non-empty segments pays for
    more: larger segments, each also without any one of its elements, which
    tolerate a difference; where even these are too few, every element by itself.
    """
    sizes = np.diff(first)
    own_band = np.searchsorted(STARTS, sizes, "right") - 1
    out = []
    for below in (0, 1):
        chosen = np.flatnonzero((sizes > 0) & (own_band >= below))
        for level in (EXACT, DELETIONS, SINGLE):
            if not len(chosen):
                break
            n = sizes[chosen]
            band = own_band[chosen] - below
            take = np.repeat(first[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
            values, owner = hashes[take], np.repeat(np.arange(len(chosen)), n)
            if level == SINGLE:
                key = mix(values ^ np.uint64(0x5851F42D4C957F2D)) + band[owner].astype(np.uint64)
                out.append((key, chosen[owner], np.full(len(owner), below - 2)))
                break
            start, size, of, sums, place = _segments(values, owner, segment_counts(band, level), band * 4 + level)
            units = np.ones(len(of), np.int64)
            if level == DELETIONS:
                units += size > 1
                within = np.repeat(np.arange(len(start)), size)
                many = size[within] > 1
                less = (sums[within] - mix(values))[many] + place[within][many]
                out.append((mix(less), chosen[owner[many]], np.full(many.sum(), below - 2)))
            left = np.bincount(of, units, len(chosen)).astype(np.int64) - most_differences(n, band) - 1
            spare = np.maximum(left, -1) if level == EXACT else np.full(len(chosen), -1)
            out.append((mix(sums + place), chosen[of], 2 * spare[of] + below))
            chosen = chosen[left < 0]
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
