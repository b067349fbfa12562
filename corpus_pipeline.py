"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before
it kept. Its result is written to the shared checkpoint folder and read again, so
a lost executor never reaches back beyond a stage. ``sf_dir`` holds the
``benchmark`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm.contamination import contaminated_documents
from lantern.llm.language import UNDETERMINED, identify_language
from lantern.llm.line_dedup import drop_repeated_lines
from lantern.llm.near_duplicates import near_duplicate_groups
from lantern.llm.packing import pack_texts
from lantern.operators.joins import broadcast_if_small
from lantern.sources.scratch import Scratch


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language, with that language; those without a letter go."""
    found = identify_language(docs, F.lit(True)).where(F.col("lang_pred") != UNDETERMINED)
    return found.select(*[F.col("lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns])


def fresh_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one repeats; those with nothing left go."""
    left = drop_repeated_lines(docs).where(F.col("text").rlike(r"\S"))
    return left.select(*[F.length("text").cast("bigint").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    gone = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(broadcast_if_small(Scratch(spark, "pipeline").keep(gone, "duplicates")), "doc_id", "left_anti").select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    gone = contaminated_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(Scratch(spark, "pipeline").keep(gone, "leaks")), "doc_id", "left_anti").select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All remaining texts as training sequences."""
    return pack_texts(docs)


STAGES = [
    ("language", known_language),
    ("lines", fresh_lines),
    ("near duplicates", one_of_each),
    ("decontamination", free_of_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    scratch.drop(*[name.replace(" ", "-") for name, _ in STAGES[:-1]])
    return docs
