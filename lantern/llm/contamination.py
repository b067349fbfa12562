"""Benchmark items that occur in training texts, found with a BM25 index of the items.

Every text is read in overlapping passages, long enough to hold any item whole.
A passage is a query. An item's score is the share of its BM25 weight that the
passage's words carry, so one threshold suits all items. Items lie in blocks, and
each word knows its largest weight in each block. Those bounds are added up for
all passages at once; only passages that can reach the threshold in a block are
searched there, item by item, with lists skipped while their bounds fall short.
What is found is then verified: the runs of five words of question and answer.
Weights come from all items, so a match does not depend on how many are indexed at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.words import shingle_hashes, small_batches, text_bytes, word_hashes
from lantern.sources.scratch import Scratch

# Share of an item's weight that a passage must carry, and share of its word runs that must be in it.
LEAST_SCORE = 0.75
LEAST_OVERLAP = 0.8
# Share of the runs reaching into an item's answer that must be exceeded; another answer after the same question stays below.
ANSWER_OVERLAP = 0.5
SHINGLE_WORDS = 5
BLOCK_ITEMS = 8
# Items indexed at once; a longer list is taken in parts, one after the other.
INDEX_ITEMS = 4096
K1, B = 1.2, 0.75


def question(text: str) -> str:
    """An item's text up to the last question mark that an answer follows; all of it if there is none."""
    cut = re.match(r"(?s)(.*\?)\s*\S", text)
    return cut[1] if cut else text


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(pa.array(texts, pa.string())))


class ItemIndex:
    """Weights of the items' words, as posting lists and as upper bounds per block of items."""

    def __init__(self, ids: list[int], texts: list[str], counted: tuple[int, float, dict[int, int]] | None = None):
        """``counted``: number and mean length of all items and how many hold each word, if these are only some of them."""
        words, first = _words(texts)
        full = np.flatnonzero(np.diff(first))
        self.ids = np.array([ids[i] for i in full], dtype=np.int64)
        self.step = int(np.diff(first).max(initial=1))
        self.terms = np.unique(words)
        items = [np.unique(np.searchsorted(self.terms, words[first[i] : first[i + 1]]), return_counts=True) for i in full]
        df = np.bincount(np.concatenate([t for t, _ in items]), minlength=len(self.terms)) if items else np.zeros(0)
        total, mean = len(items), len(words) / max(len(items), 1)
        if counted:
            total, mean, df = *counted[:2], np.array([counted[2][t] for t in self.terms.view(np.int64).tolist()])
        idf = np.log(1 + (total - df + 0.5) / (df + 0.5))
        self.lists: list[dict[int, float]] = [{} for _ in self.terms]
        self.bounds = np.zeros((len(self.terms), -(-len(items) // BLOCK_ITEMS)), dtype=np.float32)
        for n, (terms, counts) in enumerate(items):
            size = first[full[n] + 1] - first[full[n]]
            weight = idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * size / mean))
            for t, w in zip(terms, weight / weight.sum(), strict=True):
                self.lists[t][n] = float(w)
                self.bounds[t, n // BLOCK_ITEMS] = max(self.bounds[t, n // BLOCK_ITEMS], w)
        runs, begin = shingle_hashes(words, first, SHINGLE_WORDS)
        asked = np.diff(_words([question(t) for t in texts])[1])
        # A run belongs to the answer if it reaches into it.
        self.runs = [np.split(runs[begin[i] : begin[i + 1]], [max(0, asked[i] - SHINGLE_WORDS + 1)]) for i in full]
        # Words are looked up by their first bits, then compared.
        self.bits = max(8, int(len(self.terms)).bit_length() + 4)
        order = np.arange(len(self.terms))
        self.slot = np.full(1 << self.bits, -1, dtype=np.int32)
        places = (self.terms >> np.uint64(64 - self.bits)).astype(np.int64)
        self.slot[places[::-1]] = order[::-1]
        self.longest = int(np.bincount(places).max(initial=1)) if len(places) else 1

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Term numbers of words, -1 for words that no item has."""
        at = self.slot[(words >> np.uint64(64 - self.bits)).astype(np.int64)]
        found = np.full(len(words), -1, dtype=np.int64)
        open_ = np.flatnonzero(at >= 0)
        for k in range(self.longest):
            t = at[open_] + k
            inside = t < len(self.terms)
            open_, t = open_[inside], t[inside]
            same = self.terms[t] == words[open_]
            found[open_[same]] = t[same]
            open_ = open_[~same]
        return found

    def search(self, terms: np.ndarray, block: int) -> list[tuple[int, float]]:
        """Items of a block that reach the threshold, with their scores."""
        order = terms[np.argsort(-self.bounds[terms, block], kind="stable")]
        bounds = self.bounds[order, block]
        rest = np.concatenate((np.cumsum(bounds[::-1])[::-1], [0]))
        low, high = block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS
        scores = dict.fromkeys(range(low, min(high, len(self.ids))), 0.0)
        for t, left in zip(order, rest, strict=False):
            # An item goes as soon as all further lists together can't lift it to the threshold.
            scores = {n: s for n, s in scores.items() if s + left >= LEAST_SCORE - 1e-6}
            if not scores or not left:
                break
            own = self.lists[t]
            for n in scores:
                scores[n] += own.get(n, 0.0)
        return [(n, s) for n, s in scores.items() if s >= LEAST_SCORE - 1e-6]

    def verified(self, item: int, runs: np.ndarray) -> float:
        """Share of the item's word runs in a passage, or 0 if question or answer is missing or too little is there."""
        asked, answered = (np.isin(part, runs) for part in self.runs[item])
        share = np.concatenate((asked, answered)).mean()
        missing = (len(asked) and not asked.any()) or (len(answered) and answered.mean() <= ANSWER_OVERLAP)
        return 0.0 if missing or share < LEAST_OVERLAP else float(share)


def _matches(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found: dict[tuple[int, int], tuple[float, float]] = {}
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            words, first = word_hashes(*text_bytes(batch.column("text")))
            terms = index.numbers(words)
            # Word w of a text lies in the passages that start a step before it and at it.
            counts = np.diff(first)
            strips = -(-counts // index.step)
            begin = np.concatenate(([0], np.cumsum(strips)))
            hit = np.flatnonzero(terms >= 0)
            doc = np.searchsorted(first, hit, "right") - 1
            strip = begin[doc] + (hit - first[doc]) // index.step
            size = len(index.terms)
            both = np.concatenate((strip * size + terms[hit], ((strip - 1) * size + terms[hit])[strip > begin[doc]]))
            both = np.unique(both)
            passage, term = both // size, both % size
            owner = np.repeat(np.arange(len(counts)), strips)
            edges = np.searchsorted(passage, np.arange(begin[-1] + 1))
            for low in range(0, int(begin[-1]), 512):
                high = min(low + 512, int(begin[-1]))
                a, b = edges[low], edges[high]
                filled = np.flatnonzero(np.diff(edges[low : high + 1]))
                if a == b:
                    continue
                bound = np.add.reduceat(index.bounds[term[a:b]], edges[low + filled] - a, axis=0)
                for row, block in np.argwhere(bound >= LEAST_SCORE - 1e-3):
                    p = low + filled[row]
                    d = owner[p]
                    for item, score in index.search(term[edges[p] : edges[p + 1]], int(block)):
                        start = first[d] + (p - begin[d]) * index.step
                        own = words[start : min(start + 2 * index.step, first[d + 1])]
                        share = index.verified(item, shingle_hashes(own, np.array([0, len(own)]), SHINGLE_WORDS)[0])
                        key = (int(doc_ids[d]), int(index.ids[item]))
                        if share and found.get(key, (0.0, 0.0)) < (share, score):
                            found[key] = (share, score)
            rows = [(*k, *v) for k, v in found.items()]
            frame = pd.DataFrame(rows, columns=["doc_id", "item_id", "overlap", "score"]).astype({"doc_id": "int64", "item_id": "int64", "overlap": float, "score": float})
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    return run


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each item, each with the item's length over the number of these words."""
    for batch in small_batches(batches):
        words, first = _words(batch.column("text").to_pylist())
        for i, part in enumerate(batch.column("part").to_pylist()):
            own = np.unique(words[first[i] : first[i + 1]]).view(np.int64)
            columns = [pa.array(np.full(len(own), part, dtype=np.int32)), pa.array(own), pa.array(np.full(len(own), (first[i + 1] - first[i]) / len(own)))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "word", "share"])


def contaminated_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, overlap, score)`` for every benchmark item that a document holds.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``, ``items`` an ``item_id`` and a ``text``;
    other columns are ignored. Letters A-Z count as lower case. What follows an item's last question mark is
    its answer, and a text with the question but another answer doesn't hold the item. An item of fewer than
    five words is only found in a text of just these words. Items without an id or a word match
    nothing, repeated items count once per id, and null or empty documents hold nothing. Without items
    or documents the result is empty.
    """
    schema = "doc_id bigint, item_id bigint, overlap double, score double"
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    usable = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("item_id is not null and text rlike '\\\\S'").distinct()
    n = usable.count()
    result = docs.sparkSession.createDataFrame([], schema)
    parts = -(-n // INDEX_ITEMS)
    usable = usable.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts or 1)).cast("int"))
    if parts > 1:
        words = Scratch(docs.sparkSession, "benchmark").keep(usable.mapInArrow(_item_words, "part int, word bigint, share double"), "words")
        mean = words.agg(F.sum("share")).first()[0] / n
        frequencies = words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    for part in range(parts):
        rows = usable.where(F.col("part") == part).collect()
        if rows:
            rows.sort(key=lambda r: (r.item_id, r.text))
            counted = (n, mean, dict(words.where(F.col("part") == part).select("word").distinct().join(frequencies, "word").collect())) if parts > 1 else None
            result = result.union(texts.mapInArrow(_matches(ItemIndex([r.item_id for r in rows], [r.text for r in rows], counted)), schema))
    return result.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.max("score").alias("score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` that ``documents`` hold."""
    return contaminated_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
