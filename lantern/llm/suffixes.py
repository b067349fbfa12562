"""Suffix arrays by two-stage sorting."""

from __future__ import annotations

import numpy as np

# Suffixes are ordered by so many bytes at least; equal beginnings beyond it may stand in any order.
DEPTH = 56


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number that sorts like them."""
    padded = np.concatenate((text, np.zeros(DEPTH + 8, np.uint8))).astype(np.uint64)
    found = np.zeros(len(text) + DEPTH, dtype=np.uint64)
    for k in range(8):
        found |= padded[k : k + len(found)] << np.uint64(56 - 8 * k)
    return found


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in order, and the eight bytes at each position.

    ``text`` is empty or ends with a zero byte after another one that is none.

    Only suffixes smaller than their successor (the suffix one byte on) are sorted. A larger one
    begins with a byte that is no smaller than its successor's first. So one scan over the buckets of
    first bytes, in order, puts each of them in place: whoever precedes a suffix just placed is next in
    its own bucket.
    """
    n, eights = len(text), _eights(text)
    if not n:
        return np.zeros(0, np.int64), eights
    following = np.append(text[1:], 0)
    # Within a run of one byte, the byte after the run decides.
    differs = np.where(text != following, np.arange(n), n - 1)
    decider = np.minimum.accumulate(differs[::-1])[::-1]
    smaller = text[decider] < following[decider]
    smaller[-1] = True
    own = np.flatnonzero(smaller)
    own = own[np.lexsort([eights[own + k] for k in range(DEPTH - 8, -8, -8)])]
    cuts = np.searchsorted(text[own], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    placed = []
    for c in range(256):
        chunks = larger[c]
        newest = np.concatenate(chunks) if chunks else own[:0]
        while len(newest):  # a run of one byte leads back into its own bucket
            before = newest[newest > 0] - 1
            newest = before[(text[before] == c) & ~smaller[before]]
            if len(newest):
                chunks.append(newest)
        bucket = np.concatenate([*chunks, own[cuts[c] : cuts[c + 1]]])
        placed.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[(text[before] > c) & ~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        heads = np.flatnonzero(np.diff(text[before], prepend=-1 if len(before) else 0))
        for part in np.split(before, heads[1:]) if len(before) else []:
            larger[text[part[0]]].append(part)
    return np.concatenate(placed), eights


def shares_prefix(order: np.ndarray, eights: np.ndarray, least: int) -> np.ndarray:
    """For each suffix of an ordered list, whether its common prefix with the one before has ``least`` bytes, up to ``DEPTH``."""
    same = np.ones(len(order), dtype=bool)
    same[:1] = False
    for k in range(0, least, 8):
        drop = np.uint64(8 * max(0, k + 8 - least))
        at = eights[order + k] >> drop
        same[1:] &= at[1:] == at[:-1]
    return same
