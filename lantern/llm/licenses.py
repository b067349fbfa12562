"""Licence detection with ordered signature rules.

Hundreds of patterns would be slow to try on every text, so one search for all
their keywords comes first, and only rules whose keyword occurs are tried. Where
detections overlap, one that lies within another of at least its priority is
dropped: "CC BY-NC 4.0" is then not also reported as plain "CC BY".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.license_rules import CONFIDENCE, PHRASE, PHRASES, Rule, build_rules
from lantern.llm.words import small_batches

# Separators become spaces and A-Z lower case; digits, letters and all non-ASCII bytes belong to words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_GAP = re.compile(b"  +")

FOUND = "doc_id bigint, n_words bigint, detections array<struct<label:string,kind:int,start:bigint,end:bigint,phrase:boolean>>"


class Detection(NamedTuple):
    """A licence named by the words ``start`` to ``end`` (exclusive) of a text."""

    label: str
    kind: int
    start: int
    end: int
    phrase: bool


@cache
def _rules() -> tuple[ahocorasick.Automaton, list[Rule]]:
    rules = build_rules()
    keywords = ahocorasick.Automaton()
    for word in {r.keyword for r in rules}:
        keywords.add_word(word, word)
    keywords.make_automaton()
    return keywords, rules


def normalise(text: str) -> bytes:
    """The words of a text in lower case (ASCII only), with one space between them."""
    return _GAP.sub(b" ", text.encode("utf-8", "surrogatepass").translate(_WORDS)).strip(b" ")


def unsuppressed(found: list[tuple[int, int, int, int]]) -> Iterator[int]:
    """Numbers of the ``(start, end, kind, order)`` rows that lie in no other of at least their kind."""
    reach: dict[int, int] = {}
    for start, end, kind, order in sorted(found, key=lambda d: (d[0], -d[1], -d[2], d[3])):
        if all(kind > other or end > far for other, far in reach.items()):
            yield order
        reach[kind] = max(end, reach.get(kind, 0))


def detect(words: bytes) -> list[Detection]:
    """All detections in a normalised text that no other one suppresses; those of the fixed phrases always stay."""
    keywords, rules = _rules()
    present = {word for _, word in keywords.iter(words.decode("latin-1"))}
    spans, places = [], []
    for r in rules if present else ():
        if r.keyword in present:
            for m in r.pattern.finditer(words):
                spans.append((m.start(), m.end(), r.kind, len(places)))
                places.append((r, m.start(), m.end()))
    kept = {order for order in unsuppressed(spans)} | {k for k, (r, *_) in enumerate(places) if r.kind == PHRASE}
    out, at, number = [], 0, 0
    for k in sorted(kept, key=lambda k: places[k][1]):
        r, start, end = places[k]
        number, at = number + words.count(b" ", at, start), start
        out.append(Detection(r.label, r.kind, number, number + words.count(b" ", start, end) + 1, r.kind == PHRASE))
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 200):
        counts, found = [], []
        for text in batch.column(1):
            words = normalise(text.as_py() or "")
            counts.append(words.count(b" ") + 1 if words else 0)
            found.append([d._asdict() for d in detect(words)])
        kind = pa.struct([("label", pa.string()), ("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("phrase", pa.bool_())])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(kind))], names=["doc_id", "n_words", "detections"]
        )


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in each text: ``doc_id``, ``n_words`` and ``detections`` in order of their place.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of ASCII letters, digits
    and non-ASCII characters, numbered from 0. A detection has a ``label``, the priority of its rule as
    ``kind``, its first word and the one after its last, and ``phrase`` if it is one of the fixed phrases, which
    are never suppressed. A text that is null, empty or without words has no words and no detections.
    Repeated rows are judged one by one.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_scan, FOUND)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the number and place of the fixed phrases and a confidence."""
    found = find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    phrases = F.filter("detections", lambda d: d["phrase"])
    starts = F.transform(phrases, lambda d: d["start"])

    def labels(detections):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))))

    sure = F.create_map(*[F.lit(v) for kind, value in CONFIDENCE.items() for v in (kind, value)])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: sure[d["kind"]])), F.lit(0.0)).alias("score"),
    )
