"""Catalog jobs: each takes ``(spark, root)`` and returns a DataFrame.

Jobs that publish files (CSV hand-off, typed snapshot, decode failures) write
under the session's shared storage root, one folder per input root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lantern.functions.literals import CAST_MEMBER, COUNTRY, CREW_MEMBER, GENRE, decode_records, with_columns_once
from lantern.operators.positions import add_row_index
from lantern.plans.catalog import (
    CATALOG_COLUMNS,
    build_catalog,
    decode_credits,
    decode_metadata,
    first_hits,
    flatten_nested_once,
    normalise_flat,
    normalise_pages,
)
from lantern.session import storage_root
from lantern.sources.csv_io import read_csv, write_csv
from lantern.sources.html_tables import extract_tables
from lantern.sources.scratch import Scratch
from lantern.sources.sinks import publish_table, read_published
from lantern.sources.tables import Tables

CATALOG_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CATALOG_COLUMNS[:-1]]
    + [T.StructField("title_year", T.IntegerType())]
)


def flat_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Recent, long US/UK films of the flat list; also handed off as a headed CSV with a row index."""
    out = normalise_flat(Tables(spark, root).flat_films)
    indexed = add_row_index(out, [F.col("source_row")], "idx")
    write_csv(indexed.select("idx", *out.columns), f"{storage_root(spark, root)}/flat_catalog_csv", index_col="idx")
    return out


def nested_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Metadata joined to credits and flattened; rows whose list text fails to decode are recorded.

    Each list text is decoded once; the failures and the catalog both read the decoded tables.
    """
    t = Tables(spark, root)
    scratch = Scratch(spark, "nested")
    meta = scratch.keep(
        with_columns_once(
            t.film_metadata.select("source_row", "id", "title", "original_language", "release_date", "runtime", "genres", "production_countries"),
            {"g": decode_records(F.col("genres"), GENRE), "_countries": decode_records(F.col("production_countries"), COUNTRY)},
        ).drop("genres", "production_countries"),
        "metadata",
    )
    cred = scratch.keep(
        with_columns_once(t.film_credits, {"c": decode_records(F.col("cast"), CAST_MEMBER), "w": decode_records(F.col("crew"), CREW_MEMBER)}).drop("cast", "crew"),
        "credits",
    )

    def failures(table: str, rows: DataFrame, lists: dict[str, str]) -> DataFrame:
        failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for c, name in lists.items()]))
        return rows.select(F.lit(table).alias("table_name"), "source_row", failed.alias("columns")).where(F.size("columns") > 0)

    found = failures("film_metadata", meta, {"g": "genres", "_countries": "production_countries"})
    publish_table(found.unionByName(failures("film_credits", cred, {"c": "cast", "w": "crew"})), f"{storage_root(spark, root)}/decode_failures")
    return flatten_nested_once(meta, cred)


def page_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return normalise_pages(t.film_pages, t.film_lookups)


def consolidate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The final catalog, one row per title.

    Published twice per run, as a typed Parquet snapshot and as a headed CSV
    with a row index; each publish replaces the previous version atomically.
    The returned frame reads the snapshot back, so reruns give the same table.
    """
    base = storage_root(spark, root)
    catalog = build_catalog(spark, root)
    publish_table(catalog, f"{base}/catalog")
    snapshot = read_published(spark, f"{base}/catalog")
    indexed = add_row_index(snapshot, [F.col("title_year").asc(), F.col("movie_title").asc()], "idx")
    scratch = Scratch(spark, "catalog-export")
    rows = scratch.keep(indexed.select("idx", *CATALOG_COLUMNS), "rows")
    write_csv(rows, f"{base}/catalog_csv", index_col="idx")
    return snapshot


def extract_page_tables(spark: SparkSession, root: str) -> DataFrame:
    return extract_tables(Tables(spark, root).film_pages)


def decode_metadata_lists(spark: SparkSession, root: str) -> DataFrame:
    return decode_metadata(Tables(spark, root).film_metadata)


def decode_credit_lists(spark: SparkSession, root: str) -> DataFrame:
    return decode_credits(Tables(spark, root).film_credits)


def first_hit_genres(spark: SparkSession, root: str) -> DataFrame:
    return first_hits(Tables(spark, root).film_lookups)


def feature_text(spark: SparkSession, root: str) -> DataFrame:
    """actor 1, actor 2, actor 3 and genres joined by single spaces; null if any part is null."""
    c = build_catalog(spark, root)
    sep = F.lit(" ")
    combined = F.concat(
        F.col("actor_1_name"), sep, F.col("actor_2_name"), sep, F.col("actor_3_name"), sep, F.col("genres")
    )
    return c.select("movie_title", combined.alias("combined"))


def catalog_row_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based position by year, then title (binary order)."""
    c = build_catalog(spark, root)
    indexed = add_row_index(c, [F.col("title_year").asc(), F.col("movie_title").asc()], "pos")
    return indexed.select("pos", "movie_title", "title_year", "source")


def catalog_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalog as a headed CSV with an unnamed index column and return what reads back.

    Raises an error if the rows read back are not those written.
    """
    base = storage_root(spark, root)
    c = build_catalog(spark, root)
    indexed = add_row_index(c, [F.col("title_year").asc(), F.col("movie_title").asc()], "idx")
    scratch = Scratch(spark, "catalog-export")
    rows = scratch.keep(indexed.select("idx", *CATALOG_COLUMNS), "rows")
    write_csv(rows, f"{base}/catalog_export_csv", index_col="idx")
    schema = T.StructType([T.StructField("idx", T.LongType())] + list(CATALOG_SCHEMA.fields))
    back = read_csv(spark, f"{base}/catalog_export_csv", schema)
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in rows.columns]).cast("decimal(38,0)"))]
    if rows.agg(*digest).first() != back.agg(*digest).first():
        raise ValueError("the exported catalog does not read back as it was written")
    scratch.drop("rows")
    return back
