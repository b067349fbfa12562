"""Removal of byte strings that an earlier document holds too, found with suffix arrays.

A byte goes if some string of ``STRING_BYTES`` bytes that covers it also starts in
a document with a smaller id.

1. Whole copies of a text go at once; the first one speaks for them.
2. Each string is labelled with the least hash of the runs of ``RUN_BYTES`` bytes
   in it. Equal strings have equal labels, and neighbouring strings mostly share
   theirs. Only labels that occur in two documents matter further.
3. The stretches of text under such labels are sent where their label belongs,
   each distinct one once per block of documents. There a suffix array brings
   equal strings together, and the smallest document id of each is sent back.
4. Blocks turn that into ranges of bytes to remove from each document.

Labels and stretches travel packed, one row for a block and a label's share.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.suffixes import shares_prefix, suffix_array
from lantern.llm.words import _BASE, _BASE_INVERSE, _powers, text_bytes
from lantern.operators.joins import broadcast_if_small
from lantern.sources.scratch import Scratch

STRING_BYTES = 50
RUN_BYTES = 20
BLOCK_BYTES = 16 << 20
SHARE_BYTES = 8 << 20
_PIECE = 1 << 19


def labels(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and label of each stretch of neighbouring strings with one label."""
    starts, counts, values = [], [], []
    up, down = _powers(_BASE, _PIECE + STRING_BYTES), _powers(_BASE_INVERSE, _PIECE + STRING_BYTES)
    width = STRING_BYTES - RUN_BYTES + 1
    for low in range(0, len(data), _PIECE):
        piece = data[low : low + _PIECE + STRING_BYTES - 1]
        n = len(piece) - STRING_BYTES + 1
        if n <= 0:
            break
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up[: len(piece)], out=total[1:])
        least = (total[RUN_BYTES:] - total[:-RUN_BYTES]) * down[: len(total) - RUN_BYTES]
        least = (least ^ (least >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        least ^= least >> np.uint64(32)
        span = 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
        # Strings end within their document.
        inside = np.ones(n + 1, dtype=bool)
        for end in offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(piece), "right")]:
            inside[max(0, int(end) - low - STRING_BYTES + 1) : max(0, int(end) - low)] = False
        inside[n] = False
        change = np.concatenate(([True], least[1:n] != least[: n - 1], [True])) | np.concatenate(([True], inside[1:] != inside[:-1]))
        edges = np.flatnonzero(change)
        kept = inside[edges[:-1]]
        starts.append(edges[:-1][kept] + low)
        counts.append(np.diff(edges)[kept])
        values.append(least[edges[:-1][kept]])
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(values)


def _split(values: np.ndarray, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """The share that a label belongs to, and the 32 bits that tell it from others there."""
    return ((values >> np.uint64(36)) % np.uint64(shares)).astype(np.int64), values.astype(np.uint32)


def _ragged(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``begin[i] ... begin[i] + counts[i] - 1`` for all i in a row."""
    return np.repeat(begin - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())


def _ints(column, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=kind) for x in column]


def _block_labels(shares: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        data, offsets = text_bytes(pa.array(rows["text"], pa.string()))
        starts, _, values = labels(data, offsets)
        share, short = _split(values, shares)
        doc = np.searchsorted(offsets, starts, "right") - 1
        key = (share.astype(np.uint64) << np.uint64(32)) | short
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        head = np.flatnonzero(np.diff(key, prepend=key[:1] + np.uint64(1)))
        tail = np.append(head[1:], len(key)) - 1
        many = doc[head] != doc[tail] if len(head) else np.zeros(0, bool)
        key = key[head]
        cuts = np.searchsorted(key >> np.uint64(32), np.arange(shares + 1, dtype=np.uint64))
        out = [
            (int(rows["block"].iloc[0]), s, key[a:b].astype(np.uint32).tobytes(), np.packbits(many[a:b]).tobytes())
            for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if b > a
        ]
        return pd.DataFrame(out, columns=["block", "share", "labels", "many"])

    return run


def _shared_labels(rows: pd.DataFrame) -> pd.DataFrame:
    """Of each block's labels, those that two documents hold, in the block or elsewhere."""
    lists = _ints(rows["labels"], "u4")
    sizes = np.array([len(x) for x in lists])
    every = np.concatenate(lists)
    many = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=n) for m, n in zip(rows["many"], sizes, strict=True)])
    order = np.argsort(every, kind="stable")
    head = np.flatnonzero(np.diff(every[order].astype(np.int64), prepend=-1))
    weight = np.add.reduceat(1 + many[order].astype(np.int64), head)
    shared = np.zeros(len(every), dtype=bool)
    shared[order] = np.repeat(weight > 1, np.diff(np.append(head, len(every))))
    parts = np.split(shared, np.cumsum(sizes)[:-1])
    found = [x[p].tobytes() for x, p in zip(lists, parts, strict=True)]
    out = pd.DataFrame({"block": rows["block"], "share": rows["share"], "labels": found})
    return out[out["labels"].str.len() > 0]


def _stretches(shares: int):
    def run(rows: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        columns = ["block", "share", "bytes", "sizes", "first_docs", "last_docs", "seen", "docs", "places"]
        if not len(rows) or not len(shared):
            return pd.DataFrame([], columns=columns)
        rows = rows.sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        data, offsets = text_bytes(pa.array(rows["text"], pa.string()))
        starts, counts, values = labels(data, offsets)
        share, short = _split(values, shares)
        wanted = np.sort(np.concatenate([
            (np.uint64(s) << np.uint64(32)) | x.astype(np.uint64) for s, x in zip(shared["share"], _ints(shared["labels"], "u4"), strict=True)
        ]))
        key = (share.astype(np.uint64) << np.uint64(32)) | short
        near = wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key
        starts, counts, share = starts[near], counts[near], share[near]
        doc = np.searchsorted(offsets, starts, "right") - 1
        order = np.argsort(share, kind="stable")
        cuts = np.searchsorted(share[order], np.arange(shares + 1))
        raw, out = data.tobytes(), []
        for s in range(shares):
            own = order[cuts[s] : cuts[s + 1]]
            if not len(own):
                continue
            number: dict[bytes, int] = {}
            seen = np.array([number.setdefault(raw[a : a + n], len(number)) for a, n in zip(starts[own].tolist(), (counts[own] + STRING_BYTES - 1).tolist(), strict=True)])
            docs = ids[doc[own]]
            first, last = np.full(len(number), np.iinfo(np.int64).max), np.full(len(number), np.iinfo(np.int64).min)
            np.minimum.at(first, seen, docs)
            np.maximum.at(last, seen, docs)
            out.append((
                int(rows["block"].iloc[0]), s, b"".join(number), np.array([len(x) for x in number], "i4").tobytes(), first.tobytes(), last.tobytes(),
                seen.astype("i4").tobytes(), docs.astype("i8").tobytes(), (starts[own] - offsets[doc[own]]).astype("i8").tobytes(),
            ))
        return pd.DataFrame(out, columns=columns)

    return run


def _earliest(rows: pd.DataFrame) -> pd.DataFrame:
    """For each stretch the smallest document of each of its strings, as runs of equal ids."""
    number: dict[bytes, int] = {}
    seen = []
    for raw, sizes in zip(rows["bytes"], _ints(rows["sizes"], "i4"), strict=True):
        ends = np.cumsum(sizes)
        seen.append(np.array([number.setdefault(raw[e - n : e], len(number)) for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]))
    first = np.full(len(number), np.iinfo(np.int64).max)
    for s, docs in zip(seen, _ints(rows["first_docs"], "i8"), strict=True):
        np.minimum.at(first, s, docs)
    # Stretches are set apart by a zero; a zero within one becomes a byte that UTF-8 never has.
    text = np.frombuffer(b"\0".join(x.replace(b"\0", b"\xff") for x in number) + b"\0", dtype=np.uint8)
    strings = np.array([len(x) - STRING_BYTES + 1 for x in number])
    begin = np.concatenate(([0], np.cumsum(strings + STRING_BYTES)[:-1]))
    at = _ragged(begin, strings)
    owner = np.full(len(text), -1, dtype=np.int64)
    owner[at] = np.repeat(np.arange(len(number)), strings)
    order, eights = suffix_array(text)
    order = order[owner[order] >= 0]
    head = np.flatnonzero(~shares_prefix(order, eights, STRING_BYTES))
    least = np.zeros(len(text), dtype=np.int64)
    least[order] = np.repeat(np.minimum.reduceat(first[owner[order]], head), np.diff(np.append(head, len(order))))
    # Runs of neighbouring strings with one smallest document.
    least, owner = least[at], owner[at]
    head = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]))))
    length, run_doc, run_owner = np.diff(np.append(head, len(at))), least[head], owner[head]
    run_place = at[head] - begin[run_owner]
    run_begin = np.searchsorted(run_owner, np.arange(len(number) + 1))
    out = []
    for block, share, s, last in zip(rows["block"], rows["share"], seen, _ints(rows["last_docs"], "i8"), strict=True):
        n = run_begin[s + 1] - run_begin[s]
        own, local = _ragged(run_begin[s], n), np.repeat(np.arange(len(s)), n)
        use = run_doc[own] < last[local]
        own, local = own[use], local[use]
        if len(own):
            out.append((block, share, local.astype("i4").tobytes(), run_place[own].astype("i4").tobytes(), length[own].astype("i4").tobytes(), run_doc[own].tobytes()))
    return pd.DataFrame(out, columns=["block", "share", "stretch", "place", "length", "doc"])


def _ranges(held: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
    """Ranges of bytes to remove, one row per document of a block."""
    docs, lows, highs = [], [], []
    answers = {s: i for i, s in enumerate(found["share"])}
    for share, seen, doc, place in zip(held["share"], _ints(held["seen"], "i4"), _ints(held["docs"], "i8"), _ints(held["places"], "i8"), strict=True):
        if share not in answers:
            continue
        row = found.iloc[answers[share]]
        stretch, at, length = (np.frombuffer(row[c], "i4").astype(np.int64) for c in ("stretch", "place", "length"))
        least = np.frombuffer(row["doc"], "i8")
        begin = np.searchsorted(stretch, seen)
        n = np.searchsorted(stretch, seen, "right") - begin
        own, occurrence = _ragged(begin, n), np.repeat(np.arange(len(seen)), n)
        use = least[own] < doc[occurrence]
        own, occurrence = own[use], occurrence[use]
        docs.append(doc[occurrence])
        lows.append(place[occurrence] + at[own])
        highs.append(place[occurrence] + at[own] + length[own] + STRING_BYTES - 1)
    columns = ["doc_id", "starts", "ends"]
    if not docs or not sum(map(len, docs)):
        return pd.DataFrame([], columns=columns)
    doc, low, high = map(np.concatenate, (docs, lows, highs))
    order = np.lexsort((low, doc))
    doc, low, high = doc[order], low[order], high[order]
    out = []
    edges = np.flatnonzero(np.diff(doc, prepend=doc[0] - 1))
    for a, b in zip(edges, np.append(edges[1:], len(doc)), strict=True):
        reach = np.maximum.accumulate(high[a:b])
        head = np.flatnonzero(np.concatenate(([True], low[a + 1 : b] > reach[:-1])))
        out.append((doc[a], low[a:b][head], reach[np.append(head[1:], b - a) - 1]))
    return pd.DataFrame(out, columns=columns)


def _cleaned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        out = []
        for doc_id, text, copy, starts, ends in zip(*(frame[c] for c in ("doc_id", "text", "copy", "starts", "ends")), strict=True):
            data = (text or "").encode()
            if copy is True:
                starts, ends = [0], [len(data)]
            elif starts is None:
                starts = ends = []
            kept = hashlib.sha256()
            at = 0
            for a, b in zip(starts, ends, strict=True):
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            out.append((doc_id, len(data), int(sum(ends) - sum(starts)), len(starts), kept.hexdigest(), [int(a) for a in starts], [int(b) for b in ends]))
        yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "starts", "ends"])


def find_repeated_strings(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, starts, ends)``, one row per document.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; other columns are ignored. ``starts`` and
    ``ends`` are the byte ranges that go, in order and apart; the digest is over the bytes that stay.
    Strings never cross documents, so a text under fifty bytes keeps everything. A null text counts as
    empty; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "repeated-strings")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    size = F.octet_length("text")
    hashed = scratch.keep(
        docs.where(size >= STRING_BYTES).select("doc_id", size.alias("size"), F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")), "hashed"
    )
    same = ["size", "h1", "h2"]
    firsts = hashed.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = scratch.keep(hashed.join(firsts, same).where("doc_id <> first_id").select("doc_id", F.lit(True).alias("copy")), "copies")
    total = hashed.agg(F.sum("size")).first()[0] or 0
    blocks, shares = math.ceil(total / BLOCK_BYTES) or 1, math.ceil(total / SHARE_BYTES) or 1
    blocked = (
        docs.where(size >= STRING_BYTES)
        .join(broadcast_if_small(copies), "doc_id", "left_anti")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    )
    by_block = blocked.groupBy("block").applyInPandas(_block_labels(shares), "block int, share int, labels binary, many binary")
    shared = scratch.keep(by_block.groupBy("share").applyInPandas(_shared_labels, "block int, share int, labels binary"), "shared")
    held = scratch.keep(
        blocked.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(
            _stretches(shares),
            "block int, share int, bytes binary, sizes binary, first_docs binary, last_docs binary, seen binary, docs binary, places binary",
        ),
        "stretches",
    )
    found = (
        held.select("block", "share", "bytes", "sizes", "first_docs", "last_docs")
        .groupBy("share")
        .applyInPandas(_earliest, "block int, share int, stretch binary, place binary, length binary, doc binary")
    )
    ranges = scratch.keep(
        held.select("block", "share", "seen", "docs", "places")
        .groupBy("block")
        .cogroup(found.groupBy("block"))
        .applyInPandas(_ranges, "doc_id bigint, starts array<bigint>, ends array<bigint>"),
        "ranges",
    )
    scratch.drop("hashed", "shared", "stretches")
    return (
        docs.join(broadcast_if_small(copies), "doc_id", "left")
        .join(broadcast_if_small(ranges), "doc_id", "left")
        .mapInPandas(_cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, starts array<bigint>, ends array<bigint>")
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated strings of every document."""
    return find_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"))
