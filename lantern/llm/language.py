"""Language identification in two steps: the family first, then the language within it.

Texts become hashed counts of three-byte runs. Linear support vector machines
are trained one against one: between families, and between the languages of a
family. Closely related languages are thus told apart by machines that have
seen nothing else. The votes of a step's machines pick the winner, and the
weakest margin of the winner gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lantern.llm.words import _LOWER, small_batches, text_bytes
from lantern.sources.scratch import Scratch

UNDETERMINED = "und"
WIDTH = 2048
# Labelled texts per language that the machines learn from, about.
TRAINING_TEXTS = 1000

# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Position of the first text and unit vectors of square roots of run counts, for a few texts at a time."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        # As many texts as fit into a megabyte, one at least; a longer one is counted piece by piece.
        end = max(at + 1, min(at + 256, int(np.searchsorted(offsets, offsets[at] + (1 << 20), "right")) - 1))
        counts = np.zeros((end - at) * WIDTH)
        for low in range(int(offsets[at]), int(offsets[end]), 1 << 20):
            high = min(low + (1 << 20), int(offsets[end]))
            b = _LOWER[data[low : min(high + 2, int(offsets[end]))]].astype(np.uint32)
            runs = ((b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(21)
            owner = np.repeat(np.arange(end - at), np.diff(np.clip(offsets[at : end + 1], low, low + len(runs))))
            counts += np.bincount(owner * WIDTH + runs, minlength=len(counts))
        found = np.sqrt(counts.reshape(end - at, WIDTH))
        yield at, found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        at = end


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, x in features(batch.column("text")):
            flat = pa.array(x.ravel().astype(np.float32))
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * WIDTH)
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(at, len(x)), pa.ListArray.from_arrays(ends, flat)], names=["lang", "x"])


class Machines:
    """One linear machine for each pair of classes; a positive margin speaks for the first."""

    def __init__(self, examples: DataFrame, label: Column, classes: list[str]):
        self.classes = classes
        self.pairs = list(combinations(range(len(classes)), 2))
        weights, offsets = np.zeros((WIDTH, len(self.pairs))), np.zeros(len(self.pairs))
        for n, (a, b) in enumerate(self.pairs):
            own = examples.where(label.isin(classes[a], classes[b])).select(
                array_to_vector(F.col("x").cast("array<double>")).alias("features"), (label == classes[a]).cast("double").alias("label")
            )
            model = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(own)
            weights[:, n], offsets[n] = model.coefficients.toArray(), model.intercept
        self.weights, self.offsets = weights, offsets

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class number and score from 0 to 1 for each row."""
        votes, margins = np.zeros((len(x), len(self.classes))), np.full((len(x), len(self.classes)), 8.0)
        for (a, b), m in zip(self.pairs, (x @ self.weights + self.offsets).T, strict=True):
            votes[:, a] += m > 0
            votes[:, b] += m <= 0
            margins[:, a], margins[:, b] = np.minimum(margins[:, a], m), np.minimum(margins[:, b], -m)
        best = (votes + 0.01 * np.tanh(margins)).argmax(1)
        return best, 1 / (1 + np.exp(-2 * margins[np.arange(len(x)), best].clip(-8, 8)))


def train(texts: DataFrame) -> tuple[Machines, dict[str, Machines]] | None:
    """Machines for the families and for the languages of each, from rows of ``text`` and ``lang``; None without examples."""
    known = texts.select("text", "lang").where("lang is not null and length(text) > 0")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, TRAINING_TEXTS / n)])
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    scratch = Scratch(texts.sparkSession, "language")
    examples = scratch.keep(picked.mapInArrow(_examples, "lang string, x array<float>"), "examples")
    seen = sorted(r.lang for r in examples.select("lang").distinct().collect())
    members: dict[str, list[str]] = {}
    for lang in seen or sorted(counts):
        members.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    names = F.create_map(*[F.lit(v) for family, langs in members.items() for lang in langs for v in (lang, family)])
    machines = Machines(examples, names[F.col("lang")], sorted(members)), {f: Machines(examples, F.col("lang"), langs) for f, langs in members.items()}
    scratch.drop("examples")
    return machines


def identify_language(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for each text, learned from the rows that ``learn_from`` selects.

    ``docs`` has ``text`` and ``lang``; all its columns stay, but older ones named ``lang_pred`` or ``score``
    are replaced. Only ``text`` takes part in a prediction. A text that is null or has no letter gets
    ``und`` with score 0, and so does every text if no row has a language to learn from.
    """
    docs = docs.drop("lang_pred", "score")
    models = train(docs.where(learn_from))
    if models is None:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))
    families, languages = models

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    place = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            texts = batch.column(place)
            names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
            for at, x in features(texts):
                family, sure = families.choose(x)
                for f in np.unique(family):
                    own = np.flatnonzero(family == f)
                    inner = languages[families.classes[f]]
                    lang, score = inner.choose(x[own])
                    names[at + own] = np.array(inner.classes, dtype=object)[lang]
                    scores[at + own] = score * sure[own]
            for i, text in enumerate(texts):
                text = text.as_py() or ""
                if not (text[:1].isalpha() or any(map(str.isalpha, text))):
                    names[i], scores[i] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)], names=schema.names)

    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning, to measure accuracy."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_language(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
