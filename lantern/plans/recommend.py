"""Film similarity and recommendation over the consolidated catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.functions.text import BLANK, UNKNOWN
from lantern.operators.edit_join import edit_join
from lantern.operators.similarity import minhash_pairs, top_k_cosine
from lantern.plans.catalog import build_catalog, rated_catalog
from lantern.sources.scratch import Scratch
from lantern.sources.tables import Tables

NEIGHBOURS = 10
PAIR_MIN_JACCARD = 0.4
# Edits that may lie between a mistyped name and a title.
TYPING_ERRORS = 2


def film_tokens(catalog: DataFrame) -> Column:
    """Field-tagged tokens: genre words, actor names, the director and the year."""
    genres = F.transform(F.filter(F.split("genres", " ", -1), lambda w: w != ""), lambda w: F.concat(F.lit("g:"), w))
    people = F.array(
        *[F.when(~F.col(c).isin(BLANK, UNKNOWN), F.concat(F.lit("a:"), F.col(c))) for c in ("actor_1_name", "actor_2_name", "actor_3_name")],
        F.when(~F.col("director_name").isin(BLANK, UNKNOWN), F.concat(F.lit("d:"), F.col("director_name"))),
        F.concat(F.lit("y:"), F.col("title_year").cast("string")),
    )
    return F.array_distinct(F.concat(genres, F.array_compact(people)))


def similar_films(spark: SparkSession, root: str) -> DataFrame:
    """For every catalog film, its ten most similar other films by shared tokens (cosine)."""
    c = build_catalog(spark, root)
    items = c.select("movie_title", film_tokens(c).alias("tokens"))
    out = top_k_cosine(items, "movie_title", "tokens", NEIGHBOURS)
    return out.select(
        F.col("seed").alias("seed_title"), "rank", F.col("neighbor").alias("neighbor_title"), "score"
    )


def approx_similar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Film pairs with Jaccard >= 0.4 over the same tokens, found by MinHash banding."""
    c = build_catalog(spark, root)
    items = Scratch(spark, "similar-pairs").keep(c.select("movie_title", film_tokens(c).alias("tokens")), "films")
    pairs = minhash_pairs(items, "movie_title", "tokens", PAIR_MIN_JACCARD)
    return pairs.select(F.col("a").alias("title_a"), F.col("b").alias("title_b"), "jaccard")


def entered_names(names: Column) -> Column:
    """Film names as users type them: case and outer white space, no-break spaces included, don't matter."""
    return F.regexp_replace(F.lower(names), r"(?U)^[\s\x{A0}]+|[\s\x{A0}]+\z", "")


def recommend_for_names(catalog: DataFrame, names: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(seed_title, rank, neighbor_title, score)`` for each entered name that equals a title of ``catalog``.

    ``names`` holds names in its first column, as typed. ``catalog`` has the seven catalog columns and
    ``rating``; films within one whole point of rating share a token, as those of one year or director do.
    Films without a rating have no such token. Only the named films are compared with the catalog.
    """
    rating = F.col("rating")
    rated = F.when(rating.isNotNull() & ~F.isnan(rating), F.array(F.concat(F.lit("r:"), F.floor(rating).cast("string")))).otherwise(F.array())
    items = catalog.select("movie_title", F.concat(film_tokens(catalog), rated).alias("tokens"))
    wanted = names.select(entered_names(F.col(names.columns[0])).alias("name")).distinct()
    out = top_k_cosine(items, "movie_title", "tokens", k, seeds=wanted, exact_ties=True)
    return out.select(F.col("seed").alias("seed_title"), "rank", F.col("neighbor").alias("neighbor_title"), "score")


def named_film_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten films like each film that users searched for, by genres, people, year and rating."""
    catalog = Scratch(spark, "recommend").keep(rated_catalog(spark, root), "catalog")
    return recommend_for_names(catalog, Tables(spark, root).film_lookups.select("query"))


def film_name_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Titles within two typing errors of each searched name that is no title itself."""
    titles = Scratch(spark, "suggest").keep(build_catalog(spark, root).select("movie_title"), "titles")
    names = Tables(spark, root).film_lookups.select(entered_names(F.col("query")).alias("name")).distinct()
    unknown = names.join(titles, names["name"] == titles["movie_title"], "left_anti")
    found = edit_join(unknown, titles, TYPING_ERRORS)
    return found.select(F.col("left").alias("name"), F.col("right").alias("movie_title"), "edits")
