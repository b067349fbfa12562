"""Near-duplicate documents: links between texts whose word shingles overlap, found with a MinHash inverted index.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold; linked documents form groups, and the smallest id of a
group stays.

1. Every text becomes a set of shingle hashes and a signature of minima.
   Documents with equal sets form a class, and only its first one goes on.
2. Each signature coordinate and its value is a posting list. Similar sets agree
   in at least ``MATCHES`` of ``COORDINATES`` coordinates (two sets at 0.8 miss
   that with a chance below one in a million), so two of them always meet in a
   list among the rarest ``COORDINATES - MATCHES + 1`` of either. Only those
   lists are joined, as stars, which gives candidate neighbourhoods. Lists of a
   passage that many texts share come last in that order and are rarely used.
3. Neighbourhoods are dealt into bounded blocks; one larger than a block is split,
   and each pair of its parts meets in one task. There the full sets are
   compared: short posting lists are merged and counted, the long ones are
   skipped until a pair can still reach the threshold. A task returns each
   group that it found as a star around its first document, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.words import mix, shingle_hashes, small_batches, text_bytes, word_hashes
from lantern.operators.components import component_stars, star_edges
from lantern.operators.joins import broadcast_if_few
from lantern.sources.scratch import Scratch

COORDINATES = 24
MATCHES = 9
# Shingles compared in one task.
BLOCK_SHINGLES = 1_500_000

_SEEDS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            shingles, first = shingle_hashes(*word_hashes(data, offsets), size)
            full = np.flatnonzero(np.diff(first))
            minima = np.zeros((batch.num_rows, COORDINATES), dtype=np.int32)
            for k in range(COORDINATES if len(full) else 0):
                ranks = ((shingles ^ _SEEDS[2 * k]) * (_SEEDS[2 * k + 1] | np.uint64(1))) >> np.uint64(32)
                minima[full, k] = np.minimum.reduceat(ranks, first[full]).astype(np.uint32).view(np.int32)
            counts, sums, others = (np.zeros(batch.num_rows, dtype=np.int64) for _ in range(3))
            for i in full:
                own = np.unique(shingles[first[i] : first[i + 1]])
                counts[i], sums[i] = len(own), own.sum().view(np.int64)
                others[i] = np.bitwise_xor.reduce(own * np.uint64(_SEEDS[0] | 1)).view(np.int64)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * COORDINATES
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (counts, sums, others)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(minima.ravel()))],
                names=["doc_id", "n_shingles", "set_sum", "set_xor", "signature"],
            )

    return run


def _tally(posts: np.ndarray, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
    """The sets that occur in ``posts``, and how often each does."""
    if len(posts) < n_sets:
        return np.unique(posts, return_counts=True)
    times = np.bincount(posts, minlength=n_sets)
    met = np.flatnonzero(times)
    return met, times[met]


def joined(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of hashes, the first one of its group.

    Sets with 100 * intersection >= ``percent`` * union are linked, and links join groups. A group is
    followed from its first set along the links. Sets already in a group leave the posting lists, so that
    many copies of one text cost little more than as many different ones.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    edge = np.concatenate(([0], np.cumsum(sizes)))
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    heads, posts = token[order], np.repeat(np.arange(n), sizes)[order]
    begin = np.searchsorted(heads, np.arange(token.max() + 2))
    group = np.full(n, -1)
    listed = left = n

    def met_in(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _tally(np.concatenate([posts[a:b] for a, b in zip(begin[tokens].tolist(), begin[tokens + 1].tolist(), strict=True)]), n)

    for first in range(n):
        if group[first] >= 0:
            continue
        group[first] = first
        left -= 1
        follow = [first]
        while follow:
            i = follow.pop()
            if left < listed // 2:
                keep = group[posts] < 0
                heads, posts, listed = heads[keep], posts[keep], left
                begin = np.searchsorted(heads, np.arange(len(begin)))
            own = token[edge[i] : edge[i + 1]]
            least = -(-percent * len(own) // 100)  # a linked set shares at least so many
            skipped = 3 * least // 4
            rarest = own[np.argsort(begin[own + 1] - begin[own], kind="stable")][: len(own) - skipped]
            met, times = met_in(rarest)
            if not np.any((times >= least - skipped) & (group[met] < 0)):
                continue
            met, common = met_in(own)
            new = met[(100 * common >= percent * (sizes[i] + sizes[met] - common)) & (group[met] < 0)]
            group[new] = first
            left -= len(new)
            follow.extend(new.tolist())
    return group


def _block_links(size: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        ids, sets = rows["doc_id"].to_numpy(), []
        # A few texts at a time, so that only the sets of the whole block are held.
        for at in range(0, len(rows), 100):
            shingles, first = shingle_hashes(*word_hashes(*text_bytes(pa.array(rows["text"].iloc[at : at + 100], pa.string()))), size)
            sets += [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        links = pd.DataFrame({"src": ids, "dst": ids[joined(sets, percent)]})
        return links[links["src"] != links["dst"]]

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``; other columns are ignored. Letters A-Z
    count as lower case. A null text, an empty one and one of white space have no shingles and link
    with nothing; a text with fewer than ``shingle_words`` words has one shingle of all its words.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    sketches = scratch.keep(
        docs.mapInArrow(
            _sketches(shingle_words),
            "doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, signature array<int>",
        ),
        "sketches",
    )
    same = ["n_shingles", "set_sum", "set_xor"]
    classes = scratch.keep(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("first_id")),
        "classes",
    )
    posts = classes.select("first_id", F.posexplode("signature").alias("place", "value")).select(
        "first_id", (F.col("place").cast("bigint") * (1 << 32) + F.col("value")).alias("post")
    )
    shared = posts.groupBy("post").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    # A document's lists that no other holds are its rarest; the rest of the prefix is taken from the shared ones.
    prefix = (
        posts.join(shared, "post")
        .groupBy("first_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "post"))).alias("posts"))
        .where(F.size("posts") >= MATCHES)
        .select("first_id", F.explode(F.expr(f"slice(posts, 1, size(posts) - {MATCHES - 1})")).alias("p"))
        .select("first_id", F.col("p.post").alias("post"))
    )
    near = component_stars(star_edges(scratch.keep(prefix, "prefix"), "first_id", ["post"]))
    near = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    members = scratch.keep(
        near.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node"), "members"
    )
    sums = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    blocks = math.ceil((members.agg(F.sum("n_shingles")).first()[0] or 0) / BLOCK_SHINGLES) + 1
    parts = F.ceil(F.col("total") / (BLOCK_SHINGLES // 2)).cast("int")
    # Written first, so that its row count decides whether the texts must move to meet it.
    dealt = scratch.keep(
        members.join(sums, "component")
        .withColumn("parts", F.when(F.col("total") > BLOCK_SHINGLES, parts).otherwise(0))
        .withColumn("own", F.expr("if(parts = 0, pmod(xxhash64(component), {0}), pmod(xxhash64(node), parts))".format(blocks)))
        .withColumn("other", F.explode(F.expr("if(parts = 0, array(-1L), sequence(0L, parts - 1L))")))
        .select(
            F.col("node").alias("doc_id"),
            F.when(F.col("parts") > 0, F.col("component")).alias("hood"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        ),
        "dealt",
    )
    links = (
        docs.join(broadcast_if_few(dealt), "doc_id")
        .groupBy("hood", "low", "high")
        .applyInPandas(_block_links(shingle_words, percent), "src bigint, dst bigint")
    )
    groups = component_stars(links)
    return (
        sketches.join(classes.select(*same, "first_id"), same, "left")
        .join(broadcast_if_few(groups.withColumnRenamed("node", "first_id")), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4)
