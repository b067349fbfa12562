"""Packing texts into training sequences of several permitted lengths.

Lengths are UTF-8 bytes, as byte-level models count them. A text longer than the
largest sequence is cut between characters. Within a share of the corpus, pieces
are placed from the longest down. Each goes to the open sequence that it leaves
fullest; if none has room, a new one opens. For each permitted length it is tried
out which of the waiting pieces would fill it, and the length that costs least per
byte of such contents is opened. In the end, each sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (2048, 4096, 8192)
# What a sequence costs beside its bytes, in bytes, and the length at which attention costs as much as all else.
SEQUENCE_COST = 64
ATTENTION_BYTES = 1 << 16
# Bytes packed together in one task; the loss at its end is a few sequences.
SHARE_BYTES = 4 << 20


def pieces_of(data: bytes, longest: int) -> list[tuple[int, int]]:
    """Cuts of a text into pieces of at most ``longest`` bytes, none inside a character."""
    cuts, at = [], 0
    while at < len(data):
        end = min(at + longest, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        cuts.append((at, end))
        at = end
    return cuts


def training_cost(length: int) -> float:
    """Cost of one sequence; attention makes it grow faster than the length."""
    return SEQUENCE_COST + length + length * length / ATTENTION_BYTES


def best_fit(
    sizes: Sequence[int], lengths: Sequence[int], cost: Callable[[int], float] = training_cost
) -> list[tuple[int, list[int]]]:
    """``(length, piece numbers)`` of each sequence; no size is over the largest length."""
    lengths = sorted(lengths)
    sequences: list[list[int]] = []
    used: list[int] = []
    room: dict[int, list[int]] = {}  # open sequences by free bytes
    free = 0  # bit n is set while a sequence with n free bytes is open
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    falling = [-sizes[i] for i in order]

    def price(length: int, at: int) -> float:
        """Cost per byte of a sequence that takes the piece at ``at`` and then always the longest waiting one that fits."""
        left = length + falling[at]
        while left and (at := bisect_left(falling, -left, at + 1)) < len(falling):
            left += falling[at]
        return cost(next(c for c in lengths if c >= length - left)) / (length - left)

    for at, i in enumerate(order):
        size = sizes[i]
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            n = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left = min((c for c in lengths if c >= size), key=lambda c: (price(c, at), c))
            n = len(sequences)
            sequences.append([])
            used.append(0)
        sequences[n].append(i)
        used[n] += size
        left -= size
        if left:
            room.setdefault(left, []).append(n)
            free |= 1 << left
    return [(next(c for c in lengths if c >= u), s) for u, s in zip(used, sequences, strict=True)]


def pack_texts(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Sequences with ``sequence_id, capacity, n_bytes, pieces, text``.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; other columns are ignored. ``pieces`` lists
    ``doc_id, start, end`` in the order in which they stand in ``text``; ``start`` and ``end`` are byte
    offsets in the document. Every byte of every text is in exactly one piece. Null and empty texts have
    no piece; an empty table gives no sequence. The smallest length must hold a character, four bytes.
    """
    if min(lengths) < 4:
        raise ValueError("a sequence must hold four bytes at least")
    texts = docs.select("doc_id", "text").where("octet_length(text) > 0")
    shares = math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / SHARE_BYTES) or 1

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        pieces, parts = [], []
        for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
            data = text.encode()
            for start, end in pieces_of(data, max(lengths)):
                pieces.append({"doc_id": doc_id, "start": start, "end": end})
                parts.append(data[start:end])
        packed = best_fit([len(p) for p in parts], lengths)
        return pd.DataFrame(
            {
                "sequence_id": [f"{key[0]}-{n}" for n in range(len(packed))],
                "capacity": [c for c, _ in packed],
                "n_bytes": [sum(len(parts[i]) for i in s) for _, s in packed],
                "pieces": [[pieces[i] for i in s] for _, s in packed],
                "text": [b"".join(parts[i] for i in s).decode() for _, s in packed],
            }
        )

    return (
        texts.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("share"))
        .applyInPandas(
            pack,
            "sequence_id string, capacity int, n_bytes int, "
            "pieces array<struct<doc_id: bigint, start: bigint, end: bigint>>, text string",
        )
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` packed into training sequences."""
    return pack_texts(spark.read.parquet(f"{root}/documents.parquet"))
