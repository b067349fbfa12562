"""Words and word shingles of a column of texts as hashes, computed on whole Arrow batches with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes have 64 bits and don't depend on a word's
place, so equal words in any two texts have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at once; bounds the memory of the working arrays.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer piece comes."""

    up = _powers(_BASE, 1 << 10)
    down = _powers(_BASE_INVERSE, 1 << 10)

    @classmethod
    def upto(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that any bits of the result can serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds the memory of a worker."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets of each; a null counts as empty."""
    whole = pc.fill_null(texts, "").cast(pa.large_binary())
    if isinstance(whole, pa.ChunkedArray):
        whole = whole.combine_chunks()
    offsets = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset : whole.offset + len(whole) + 1]
    data = whole.buffers()[2]
    found = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return found[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the position of its first word (with the end appended)."""
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[offsets] = True
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        if end < len(data):  # cut between two words
            cut = np.flatnonzero(_SPACE[data[at:end]] | opens[at:end])
            if len(cut) and cut[-1] > 0:
                end = at + int(cut[-1])
            else:
                while end < len(data) and not (_SPACE[data[end]] or opens[end]):
                    end += 1
        piece = _LOWER[data[at:end]] if lower else data[at:end]
        n = len(piece)
        _Powers.upto(n + 1)
        inside = ~_SPACE[piece]
        before = np.concatenate(([False], inside[:-1]))
        start = np.flatnonzero(inside & (~before | opens[at:end]))
        after = np.concatenate((inside[1:], [False]))
        last = np.flatnonzero(inside & (~after | np.concatenate((opens[at + 1 : end], [True]))))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * _Powers.up[:n], out=total[1:])
        hashes.append(mix((total[last + 1] - total[start]) * _Powers.down[start]))
        starts.append(start + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and for each text the position of its first run.

    A text with fewer words gives one run of all its words; a text without words gives none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(runs)))
    place = np.arange(begins[-1]) - np.repeat(begins[:-1] - first[:-1], runs)
    have = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(len(place), dtype=np.uint64)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(k < have, padded[place + k], np.uint64(k + 1))
    return mix(total), begins
