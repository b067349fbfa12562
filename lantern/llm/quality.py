"""Document quality from two views that teach each other.

One classifier reads the text: which words occur, and the shapes of its
characters. The other sees only metadata: source, language and length. Both start
from the labelled documents. In each round, each labels those further documents
that it is sure of, and the other learns from them too. Labelled documents that
neither has seen then calibrate the two and set their weights, and the joint
score is given to every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.words import small_batches, text_bytes, word_hashes
from lantern.sources.scratch import Scratch

# Labelled documents to learn from and further ones to exchange labels on, about.
LABELLED, UNLABELLED = 12000, 4000
# So few parts send their gradients straight to the driver, without a shuffle in each step.
TRAINING_PARTITIONS = 4
ROUNDS = 2
SURE = 0.97
WORD_BITS, SHAPE_BITS = 15, 12
WIDTH = (1 << WORD_BITS) + (1 << SHAPE_BITS)
META_WIDTH = 1024

# Lower case, upper case, digits and other letters count as one character each; punctuation and white space stay.
_SHAPE = np.arange(256, dtype=np.uint32)
_SHAPE[97:123] = _SHAPE[128:] = 97
_SHAPE[65:91] = 65
_SHAPE[48:58] = 48


def text_view(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: the first one's position, their number, and text, feature and value of each entry."""
    data, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, min(at + 256, int(np.searchsorted(offsets, offsets[at] + (1 << 20), "right")) - 1))
        own, cuts = data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        words, first = word_hashes(own, cuts)
        row = np.repeat(np.arange(end - at), np.diff(first))
        seen = np.unique((row << WORD_BITS) | (words >> np.uint64(64 - WORD_BITS)).astype(np.int64))
        shape = _SHAPE[own]
        runs = ((shape[:-2] | shape[1:-1] << np.uint32(8) | shape[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SHAPE_BITS)
        row = np.repeat(np.arange(end - at), np.diff(np.minimum(cuts, len(runs))))
        counts = np.bincount((row << SHAPE_BITS) | runs, minlength=(end - at) << SHAPE_BITS).reshape(end - at, -1)
        rows, shapes = np.nonzero(counts)
        share = np.sqrt(counts[rows, shapes] / np.maximum(np.diff(cuts), 1)[rows])
        yield (
            at, end - at, np.concatenate((seen >> WORD_BITS, rows)),
            np.concatenate((seen & ((1 << WORD_BITS) - 1), shapes + (1 << WORD_BITS))), np.concatenate((np.full(len(seen), 1.0), 2 * share)),
        )
        at = end


def _vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at, n, rows, features, values in text_view(pa.array(frame["text"], pa.string())):
            order = np.lexsort((features, rows))
            cuts = np.searchsorted(rows[order], np.arange(1, n))
            part = frame.iloc[at : at + n].drop(columns="text")
            yield part.assign(features=np.split(features[order], cuts), values=np.split(values[order], cuts))


def metadata_features(docs: DataFrame) -> F.Column:
    """Three feature numbers: source, language and size; a column that ``docs`` lacks counts as null."""
    have = lambda c: F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string")
    size = F.floor(F.log2(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)))).cast("int")
    bucket = lambda c, low, n: (F.pmod(F.xxhash64(F.coalesce(c, F.lit("\0"))), F.lit(n)) + low).cast("int")
    return F.array(bucket(have("source"), 0, 768), bucket(have("lang"), 768, 192), 960 + size)


def _fit(rows: DataFrame, view: str, more: DataFrame | None) -> LogisticRegressionModel:
    known = rows.where("use = 'learn'").select(view, "label")
    if more is not None:
        known = known.unionByName(rows.join(more, "doc_id").select(view, F.col("given").alias("label")))
    return LogisticRegression(
        featuresCol=view, rawPredictionCol=f"{view}_margins", probabilityCol="", predictionCol="", maxIter=80, regParam=2e-5, standardization=False
    ).fit(known)


def _weights(model: LogisticRegressionModel) -> tuple[np.ndarray, float]:
    return model.coefficients.toArray(), float(model.intercept)


def _margins(rows: DataFrame, text: LogisticRegressionModel, meta: LogisticRegressionModel) -> DataFrame:
    margin = lambda view: vector_to_array(f"{view}_margins")[1]
    return meta.transform(text.transform(rows)).select("doc_id", "label", "use", margin("text_view").alias("text"), margin("meta_view").alias("meta"))


def train(docs: DataFrame, labels: DataFrame):
    """Both views' weights and how to join them; None unless there are labels of both sorts."""
    n_labels, n_docs = labels.count(), docs.count()
    draw = lambda share: F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    known = docs.join(labels.where(draw(LABELLED / max(n_labels, 1))), "doc_id")
    # The quarter that calibrates is told apart by other bits of the same hash.
    use = F.when(F.pmod(F.shiftright(F.xxhash64("doc_id"), 24), F.lit(4)) == 0, "calibrate").otherwise("learn")
    further = docs.where(draw(UNLABELLED / max(n_docs, 1))).join(labels.select("doc_id"), "doc_id", "left_anti")
    picked = known.withColumn("use", use).unionByName(further.withColumn("label", F.lit(None).cast("double")).withColumn("use", F.lit("exchange")))
    sparse = F.udf(lambda i, v, n: Vectors.sparse(n, i, v), VectorUDT())
    scratch = Scratch(docs.sparkSession, "quality")
    views = scratch.keep(
        picked.select("doc_id", "label", "use", "meta", "text").mapInPandas(
            _vectors, "doc_id bigint, label double, use string, meta array<int>, features array<int>, values array<double>"
        ),
        "views",
    )
    ones = F.transform("meta", lambda _: F.lit(1.0))
    rows = views.select(
        "doc_id", "label", "use", sparse("features", "values", F.lit(WIDTH)).alias("text_view"), sparse(F.array_sort("meta"), ones, F.lit(META_WIDTH)).alias("meta_view")
    ).coalesce(TRAINING_PARTITIONS).persist()
    try:
        if {r.label for r in rows.where("use = 'learn'").select("label").distinct().collect()} != {0.0, 1.0}:
            return None
        from_text = from_meta = None
        for _ in range(ROUNDS + 1):
            text, meta = _fit(rows, "text_view", from_meta), _fit(rows, "meta_view", from_text)
            open_ = _margins(rows.where("use = 'exchange'"), text, meta)
            least = float(np.log(SURE / (1 - SURE)))
            sure = lambda view: open_.where(F.abs(view) >= least).select("doc_id", (F.col(view) > 0).cast("double").alias("given"))
            from_text, from_meta = sure("text"), sure("meta")
        held = _margins(rows.where("use = 'calibrate'"), text, meta).select(array_to_vector(F.array("text", "meta")).alias("features"), "label")
        if held.select("label").distinct().count() < 2:
            return _weights(text), _weights(meta), np.array([1.0, 0.0]), 0.0
        return _weights(text), _weights(meta), *_weights(LogisticRegression(regParam=1e-3).fit(held))
    finally:
        rows.unpersist()
        scratch.drop("views")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score, kept)``: the chance that a document is good, and whether it is at least one half.

    ``docs`` has a unique, non-null ``doc_id`` and a ``text``, and may have ``source`` and ``lang``; other
    columns are ignored. ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad), and may have ``toxic``;
    a toxic text counts as bad, and rows without a quality are ignored. A null text counts as empty, a
    null source or language as a value of its own. Without labels of both sorts every score is one half and
    everything is kept. An empty table gives an empty result.
    """
    toxic = F.coalesce("toxic", F.lit(0)) if "toxic" in labels.columns else F.lit(0)
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min(((F.col("quality") == 1) & (toxic == 0)).cast("double")).alias("label"))
    rows = docs.select("doc_id", "text", metadata_features(docs).alias("meta"))
    models = train(rows, known)
    if models is None:
        return rows.select("doc_id", F.lit(0.5).alias("score"), F.lit(True).alias("kept"))
    (text_weights, text_offset), (meta_weights, meta_offset), joint, offset = models

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            margins = np.zeros(batch.num_rows)
            for at, n, texts, features, values in text_view(batch.column("text")):
                margins[at : at + n] = np.bincount(texts, values * text_weights[features], minlength=n)
            other = meta_weights[batch.column("meta").flatten().to_numpy().reshape(batch.num_rows, -1)].sum(axis=1)
            chance = 1 / (1 + np.exp(-(joint[0] * (margins + text_offset) + joint[1] * (other + meta_offset) + offset)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    scored = rows.mapInArrow(score, rows.select("doc_id").schema.add("score", "double"))
    return scored.withColumn("kept", F.col("score") >= 0.5)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from ``labels``."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
