"""Film catalog consolidation.

Three sources describe films in different shapes: an old flat list, film
metadata with credits whose list columns are stored as Python-literal text,
and stored web pages whose release tables carry credit text, with genres from
stored title-search answers. Each source is normalised to the seven catalog
columns; the final catalog keeps one row per title with a fixed source
precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.functions.literals import CAST_MEMBER, COUNTRY, CREW_MEMBER, GENRE, decode_records, with_columns_once
from lantern.functions.text import (
    BLANK,
    UNKNOWN,
    credit_actor,
    credit_director,
    genre_names,
    joined_or_null,
    strip_trailing_space,
)
from lantern.sources.html_tables import extract_tables
from lantern.sources.tables import Tables

CATALOG_COLUMNS = (
    "movie_title", "director_name", "actor_1_name", "actor_2_name", "actor_3_name", "genres", "title_year",
)
TEXT_COLUMNS = CATALOG_COLUMNS[:-1]
NAME_COLUMNS = ("director_name", "actor_1_name", "actor_2_name", "actor_3_name")

# Flat-list filter.
FLAT_COUNTRIES = ("USA", "UK")
FLAT_MIN_YEAR_EXCLUSIVE = 1970
FLAT_MIN_DURATION = 74
# Metadata filter.
NESTED_LANGUAGE = "en"
NESTED_MIN_YEAR_EXCLUSIVE = 1970
NESTED_MIN_RUNTIME = 84
NESTED_COUNTRY = "United States of America"
# Source precedence in the consolidated catalog, first wins.
SOURCE_PRECEDENCE = ("nested", "flat", "page")
# Release tables are recognised by these header cells.
RELEASE_TABLE_HEADERS = ("Title", "Cast and crew")
GENRES_SCHEMA = "struct<genres: array<struct<id: bigint, name: string>>>"


def _valid_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


# ---------------------------------------------------------------- flat list


def flat_filters(films: DataFrame) -> list[tuple[str, Column]]:
    """The flat list's filter steps, in order; each test fails on null or NaN."""
    return [
        ("country", F.col("country").isin(*FLAT_COUNTRIES)),
        ("year", _valid_number(F.col("title_year")) & (F.col("title_year") > FLAT_MIN_YEAR_EXCLUSIVE)),
        ("duration", _valid_number(F.col("duration")) & (F.col("duration") >= FLAT_MIN_DURATION)),
    ]


def normalise_flat(films: DataFrame) -> DataFrame:
    keep = None
    for _, test in flat_filters(films):
        keep = test if keep is None else keep & test
    kept = films.where(keep)
    return kept.select(
        "source_row",
        F.lower(strip_trailing_space(F.col("movie_title"))).alias("movie_title"),
        *[F.coalesce(F.lower(F.col(c)), F.lit(UNKNOWN)).alias(c) for c in NAME_COLUMNS],
        F.regexp_replace(F.lower(F.col("genres")), r"\|", " ").alias("genres"),
        F.col("title_year").cast("int").alias("title_year"),
    )


# ---------------------------------------------------------------- metadata and credits


def decode_metadata(metadata: DataFrame) -> DataFrame:
    decoded = with_columns_once(
        metadata.select("source_row", "genres", "production_countries"),
        {"g": decode_records(F.col("genres"), GENRE), "c": decode_records(F.col("production_countries"), COUNTRY)},
    )
    return decoded.select(
        "source_row",
        F.col("g").alias("genres"),
        F.col("g").isNotNull().alias("genres_ok"),
        F.col("c").alias("countries"),
        F.col("c").isNotNull().alias("countries_ok"),
    )


def decode_credits(credits: DataFrame) -> DataFrame:
    decoded = with_columns_once(
        credits.select("source_row", "id", "cast", "crew"),
        {"c": decode_records(F.col("cast"), CAST_MEMBER), "w": decode_records(F.col("crew"), CREW_MEMBER)},
    )
    return decoded.select(
        "source_row",
        "id",
        F.col("c").alias("cast"),
        F.col("c").isNotNull().alias("cast_ok"),
        F.col("w").alias("crew"),
        F.col("w").isNotNull().alias("crew_ok"),
    )


def _release_date(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))


def with_countries(metadata: DataFrame) -> DataFrame:
    """Metadata with its production countries decoded once, as ``_countries``."""
    return with_columns_once(metadata, {"_countries": decode_records(F.col("production_countries"), COUNTRY)})


def nested_filters(metadata: DataFrame) -> list[tuple[str, Column]]:
    """The metadata filter steps, in order, over :func:`with_countries` rows."""
    released = _release_date(F.col("release_date"))
    countries = F.col("_countries")
    us_entries = F.size(F.filter(countries, lambda x: x["name"] == NESTED_COUNTRY))
    return [
        ("language", F.col("original_language") == NESTED_LANGUAGE),
        (
            "year_runtime",
            released.isNotNull()
            & (F.year(released) > NESTED_MIN_YEAR_EXCLUSIVE)
            & _valid_number(F.col("runtime"))
            & (F.col("runtime") >= NESTED_MIN_RUNTIME),
        ),
        ("country", countries.isNotNull() & (us_entries == 1)),
        ("title_id", F.col("title").isNotNull() & F.col("id").rlike(r"^[0-9]+\z")),
    ]


def nested_joined(metadata: DataFrame, credits: DataFrame) -> DataFrame:
    """Qualifying metadata joined to every credits row of the same film id."""
    meta = metadata.where(F.col("original_language") == NESTED_LANGUAGE)
    meta = with_countries(meta)
    keep = None
    for _, test in nested_filters(meta):
        keep = test if keep is None else keep & test
    meta = meta.where(keep).select(
        F.col("source_row").alias("meta_row"),
        F.col("id").try_cast("bigint").alias("film_id"),
        "title",
        "release_date",
        F.col("genres").alias("genres_text"),
    )
    cred = credits.select(
        F.col("source_row").alias("credit_row"), F.col("id").alias("film_id"), "cast", "crew"
    )
    return meta.join(cred, "film_id")


def flatten_nested(joined: DataFrame) -> DataFrame:
    """Catalog columns of joined rows whose list columns are still text."""
    return flatten_decoded(
        with_columns_once(
            joined.select("meta_row", "credit_row", "title", "release_date", "genres_text", "cast", "crew"),
            {
                "g": decode_records(F.col("genres_text"), GENRE),
                "c": decode_records(F.col("cast"), CAST_MEMBER),
                "w": decode_records(F.col("crew"), CREW_MEMBER),
            },
        )
    )


def flatten_decoded(joined: DataFrame) -> DataFrame:
    """Catalog columns of joined rows with genres ``g``, cast ``c`` and crew ``w`` as lists; a null list drops the row."""
    decoded = joined.where(F.col("g").isNotNull() & F.col("c").isNotNull() & F.col("w").isNotNull())
    directors = F.transform(F.filter(F.col("w"), lambda x: x["job"] == "Director"), lambda x: x["name"])

    def actor(k: int) -> Column:
        return F.when(F.size("c") >= k, F.get(F.col("c"), k - 1)["name"]).otherwise(F.lit(BLANK))

    out = decoded.select(
        "meta_row",
        "credit_row",
        F.col("title").alias("movie_title"),
        joined_or_null(directors, BLANK).alias("director_name"),
        actor(1).alias("actor_1_name"),
        actor(2).alias("actor_2_name"),
        actor(3).alias("actor_3_name"),
        joined_or_null(genre_names(F.col("g")), BLANK).alias("genres"),
        F.year(_release_date(F.col("release_date"))).alias("title_year"),
    ).dropna(how="any")
    return out.select(
        "meta_row", "credit_row", *[F.lower(F.col(c)).alias(c) for c in TEXT_COLUMNS], "title_year"
    )


def flatten_nested_once(metadata: DataFrame, credits: DataFrame) -> DataFrame:
    """The nested catalog from metadata with ``g`` and ``_countries`` and credits with ``c`` and ``w``, all decoded before."""
    keep = None
    for _, test in nested_filters(metadata):
        keep = test if keep is None else keep & test
    meta = metadata.where(keep).select(F.col("source_row").alias("meta_row"), F.col("id").try_cast("bigint").alias("film_id"), "title", "release_date", "g")
    return flatten_decoded(meta.join(credits.select(F.col("source_row").alias("credit_row"), F.col("id").alias("film_id"), "c", "w"), "film_id"))


def normalise_nested(metadata: DataFrame, credits: DataFrame) -> DataFrame:
    return flatten_nested(nested_joined(metadata, credits))


# ---------------------------------------------------------------- pages and lookups


def lookup_genres(body: Column, empty_marker: str = "") -> Column:
    """Genre string from a stored detail document; null without a body or genres."""
    records = F.from_json(body, GENRES_SCHEMA)["genres"]
    names = genre_names(records)
    return F.when(records.isNull() | (F.size(records) == 0), F.lit(None)).otherwise(
        joined_or_null(names, empty_marker)
    )


def first_hits(lookups: DataFrame) -> DataFrame:
    """Per distinct query, the hit with the smallest rank, then film id, and its genres.

    When the same hit was stored more than once, a body wins over none, then
    the one fetched last, then the text that sorts first.

    A map-side combined ``min`` of a struct, so a query with many rows never
    gathers them in one task.
    """
    latest_first = F.coalesce(-F.unix_micros("fetched_at"), F.lit(2**63 - 1)).alias("age")
    ranked = F.struct("hit_rank", "film_id", F.col("body").isNull().alias("no_body"), latest_first, "body")
    best = lookups.groupBy("query").agg(F.min(ranked).alias("best"))
    return best.select(
        "query",
        F.col("best.film_id").alias("film_id"),
        lookup_genres(F.col("best.body")).alias("genres"),
    )


def release_rows(pages: DataFrame) -> DataFrame:
    """Body rows of release tables, with the page year."""
    tables = extract_tables(pages.select("page_id", "html"), with_headers=True)
    has_headers = F.array_contains("headers", RELEASE_TABLE_HEADERS[0]) & F.array_contains(
        "headers", RELEASE_TABLE_HEADERS[1]
    )
    years = pages.select("page_id", "year")
    return tables.where(has_headers).drop("headers").join(years, "page_id")


def normalise_pages(pages: DataFrame, lookups: DataFrame) -> DataFrame:
    rows = release_rows(pages)
    c = F.col("cells")["Cast and crew"]
    title = F.col("cells")["Title"]
    hits = first_hits(lookups).select(F.col("query").alias("title_cell"), "genres")
    base = rows.select(
        "page_id",
        "table_idx",
        "row_idx",
        title.alias("title_cell"),
        credit_director(c).alias("director_name"),
        credit_actor(c, 1).alias("actor_1_name"),
        credit_actor(c, 2).alias("actor_2_name"),
        credit_actor(c, 3).alias("actor_3_name"),
        F.col("year").alias("title_year"),
    )
    joined = base.join(hits, "title_cell", "left")
    return joined.select(
        "page_id",
        "table_idx",
        "row_idx",
        F.lower("title_cell").alias("movie_title"),
        *[F.lower(F.col(c)).alias(c) for c in NAME_COLUMNS],
        F.lower("genres").alias("genres"),
        F.col("title_year").cast("int").alias("title_year"),
    )


# ---------------------------------------------------------------- consolidation


def catalog_candidates(t: Tables) -> DataFrame:
    """All source rows in one frame with their source name, precedence and order keys."""
    nested = normalise_nested(t.film_metadata, t.film_credits).select(
        *CATALOG_COLUMNS,
        F.lit("nested").alias("source"),
        F.concat(F.lit("nested:"), F.col("meta_row").cast("string"), F.lit(":"), F.col("credit_row").cast("string")).alias("row_ref"),
        F.col("meta_row").alias("k1"),
        F.col("credit_row").alias("k2"),
        F.lit(0).cast("bigint").alias("k3"),
    )
    flat = normalise_flat(t.flat_films).select(
        *CATALOG_COLUMNS,
        F.lit("flat").alias("source"),
        F.concat(F.lit("flat:"), F.col("source_row").cast("string")).alias("row_ref"),
        F.col("source_row").alias("k1"),
        F.lit(0).cast("bigint").alias("k2"),
        F.lit(0).cast("bigint").alias("k3"),
    )
    page = normalise_pages(t.film_pages, t.film_lookups).select(
        *CATALOG_COLUMNS,
        F.lit("page").alias("source"),
        F.concat_ws(":", F.lit("page"), F.col("page_id").cast("string"), F.col("table_idx").cast("string"), F.col("row_idx").cast("string")).alias("row_ref"),
        F.col("page_id").alias("k1"),
        F.col("table_idx").cast("bigint").alias("k2"),
        F.col("row_idx").cast("bigint").alias("k3"),
    )
    return nested.unionByName(flat).unionByName(page)


def complete_rows(candidates: DataFrame) -> DataFrame:
    return candidates.dropna(how="any", subset=list(CATALOG_COLUMNS))


def winning_rows(candidates: DataFrame) -> DataFrame:
    """Per title, the row ``w`` that stands for it: best source precedence, then last in source order.

    Implemented as a ``min`` over an ordering struct, which aggregates map-side:
    a title repeated across millions of rows is reduced before the shuffle.
    """
    rank = F.lit(len(SOURCE_PRECEDENCE))
    for i, name in reversed(list(enumerate(SOURCE_PRECEDENCE))):
        rank = F.when(F.col("source") == name, F.lit(i)).otherwise(rank)
    ordered = complete_rows(candidates).select(
        "movie_title",
        F.struct(
            rank.alias("p"),
            (-F.col("k1")).alias("k1"),
            (-F.col("k2")).alias("k2"),
            (-F.col("k3")).alias("k3"),
            *[F.col(c) for c in CATALOG_COLUMNS[1:]],
            F.col("source"),
        ).alias("w"),
    )
    return ordered.groupBy("movie_title").agg(F.min("w").alias("w"))


def consolidate(candidates: DataFrame) -> DataFrame:
    """One row per title, from the source row that wins it."""
    return winning_rows(candidates).select("movie_title", *[F.col(f"w.{c}").alias(c) for c in CATALOG_COLUMNS[1:]], F.col("w.source").alias("source"))


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    return consolidate(catalog_candidates(Tables(spark, root)))


def rated_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with ``rating``: the average rating in the source row that won the title; null for page films."""
    t = Tables(spark, root)
    ratings = t.film_metadata.select(F.lit("nested").alias("source"), (-F.col("source_row")).alias("k1"), F.col("vote_average").alias("rating")).unionByName(
        t.flat_films.select(F.lit("flat").alias("source"), (-F.col("source_row")).alias("k1"), F.col("imdb_score").alias("rating"))
    )
    won = winning_rows(catalog_candidates(t)).select("movie_title", *[F.col(f"w.{c}").alias(c) for c in (*CATALOG_COLUMNS[1:], "source", "k1")])
    return won.join(ratings, ["source", "k1"], "left").select(*CATALOG_COLUMNS, "source", "rating")
