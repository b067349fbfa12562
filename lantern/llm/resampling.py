"""Importance resampling of documents towards a target distribution.

Words and word pairs fall into buckets by their checksum. How much more often a
bucket occurs in the target texts than in the corpus is its gain. Documents are
then drawn without replacement, with chances that grow with their mean gain: the
highest sums of weight and Gumbel noise are such a draw. An untrained tokenizer
splits each text once; its buckets are stored, since the gains are only known
after all texts were counted.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from lantern.llm.words import small_batches
from lantern.operators.positions import add_row_index
from lantern.sources.scratch import Scratch

# Words are runs of digits, lower-case ASCII letters and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Characters that are split at once; bounds the memory that a long text takes.
PIECE = 1 << 18

_GAP = re.compile(SEPARATORS)


def pieces(text: str) -> Iterator[str]:
    """A text in lower case (ASCII only), cut between words."""
    text, at = text.encode("utf-8", "replace").translate(LOWER).decode(), 0
    while at < len(text):
        gap = _GAP.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


def feature_buckets(text: str, split: Split, most_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of one to ``most_words`` words."""
    found: list[int] = []
    n, running = 0, []  # checksums of the runs that end at the last word, the longest first
    for piece in pieces(text):
        for word, _ in split.pre_tokenize_str(piece):
            own = word.encode()
            after = b" " + own
            running = [crc32(after, c) for c in running[max(0, len(running) - most_words + 1) :]]
            running.append(crc32(own))
            found += running
            n += 1
    return n, np.array(found, dtype=np.uint32) % np.uint32(buckets)


def _bucketed(docs: DataFrame, most_words: int, buckets: int) -> DataFrame:
    small = np.uint16 if buckets <= 1 << 16 else np.uint32

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Split(Regex(SEPARATORS + "+"), "removed")
        for batch in small_batches(batches, 200):
            found = [feature_buckets(t.as_py() or "", split, most_words, buckets) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([b.astype(small).tobytes() for _, b in found], pa.binary())],
                names=["doc_id", "n_words", "features"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(scan, "doc_id bigint, n_words bigint, features binary")


def _histogram(bucketed: DataFrame, buckets: int) -> list[int]:
    """How many features fall into each bucket."""
    small = np.uint16 if buckets <= 1 << 16 else np.uint32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for f in batch.column(0):
                total += np.bincount(np.frombuffer(f.as_py(), dtype=small), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    out = [0] * buckets
    for bucket, n in bucketed.select("features").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus share of each bucket, with one added to each count."""
    buckets, s_all, t_all = len(corpus), sum(corpus), sum(target)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets)))) for s, t in zip(corpus, target, strict=True)],
        dtype=np.int64,
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, most_words: int = 2, buckets: int = 10000, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, preferring those like ``target``.

    ``docs`` has unique ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored. Returns every
    document with ``n_features``, its ``weight`` in thousandths, its ``score`` and, if drawn, its ``rank`` from 1;
    equal scores are ranked by the smaller id. The draw depends on ``seed`` and the ids only, so it repeats. A text
    that is null, empty or without words has no features and weight 0. Without any target text, no feature is
    preferred. Repeated rows count and are drawn one by one. No documents give no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "resampling")
    small = np.uint16 if buckets <= 1 << 16 else np.uint32
    bucketed = scratch.keep(_bucketed(docs, most_words, buckets), "features")
    wanted = _histogram(_bucketed(target.select(F.lit(0).alias("doc_id"), "text"), most_words, buckets), buckets)
    gains = bucket_gains(_histogram(bucketed, buckets), wanted)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, weights, scores = [], [], []
            for doc_id, features in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
                own = np.frombuffer(features.as_py(), dtype=small)
                weight = int(gains[own].sum()) // len(own) if len(own) else 0
                drawn = (int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
                counts.append(len(own))
                weights.append(weight)
                scores.append(weight + math.floor(-1000 * math.log(-math.log(drawn))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in (counts, weights, scores))],
                names=["doc_id", "n_words", "n_features", "weight", "score"],
            )

    scored = scratch.keep(bucketed.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"), "scores")
    scratch.drop("features")
    long_enough = F.col("n_words") >= least_words
    eligible = scored.where(long_enough)
    drawn = percent * eligible.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = add_row_index(eligible.select(*columns), [F.desc("score"), F.asc("doc_id")], "pos")
    rank = F.when(F.col("pos") < drawn, F.col("pos") + 1)
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~long_enough).select(*columns, F.lit(None).cast("bigint").alias("rank"))
    )


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of ``documents``, drawn to resemble the texts of ``benchmark``."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
