"""Profiles and reports over the catalog sources and the consolidated catalog.

Stage counts, value frequencies, numeric and text summaries, null counts and
vocabularies describe the raw sources; overlap, remake collisions, top actors
and genre counts describe what consolidation produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lantern.functions.text import BLANK, UNKNOWN
from lantern.operators.positions import add_row_index
from lantern.plans.catalog import (
    CATALOG_COLUMNS,
    SOURCE_PRECEDENCE,
    build_catalog,
    catalog_candidates,
    complete_rows,
    flat_filters,
    flatten_nested,
    nested_filters,
    nested_joined,
    normalise_flat,
    with_countries,
)
from lantern.sources.tables import Tables

TOP_ACTORS = 50
HEAD_TAIL_ROWS = 5
SLICE_START, SLICE_STOP = 100, 200


def catalog_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each cumulative filter step of the flat and nested jobs."""
    t = Tables(spark, root)
    flat = t.flat_films
    steps, keep, aggs = ["all"], F.lit(True), [F.count(F.lit(1)).alias("s0")]
    for i, (name, test) in enumerate(flat_filters(flat), start=1):
        keep = keep & test
        steps.append(name)
        aggs.append(F.count(F.when(keep, 1)).alias(f"s{i}"))
    flat_counts = flat.agg(*aggs).first()
    rows = [("flat", i, s, int(flat_counts[f"s{i}"])) for i, s in enumerate(steps)]

    meta = with_countries(t.film_metadata)
    steps, keep, aggs = ["all"], F.lit(True), [F.count(F.lit(1)).alias("s0")]
    for i, (name, test) in enumerate(nested_filters(meta), start=1):
        keep = keep & test
        steps.append(name)
        aggs.append(F.count(F.when(keep, 1)).alias(f"s{i}"))
    meta_counts = meta.agg(*aggs).first()
    rows += [("nested", i, s, int(meta_counts[f"s{i}"])) for i, s in enumerate(steps)]
    joined = nested_joined(t.film_metadata, t.film_credits)
    n = len(steps)
    rows.append(("nested", n, "joined", joined.count()))
    rows.append(("nested", n + 1, "complete", flatten_nested(joined).count()))
    return spark.createDataFrame(rows, "job string, step int, step_name string, rows bigint")


def _as_text_group(c: Column, dtype: T.DataType, integral: bool = False) -> Column:
    if isinstance(dtype, T.DoubleType):
        valid = F.when(~F.isnan(c), c)
        return valid.cast("bigint").cast("string") if integral else valid.cast("string")
    return c.cast("string")


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Rows per value of the main categorical columns; null and NaN form one group."""
    t = Tables(spark, root)
    specs = [
        ("flat_films", t.flat_films, "country", False),
        ("flat_films", t.flat_films, "title_year", True),
        ("flat_films", t.flat_films, "language", False),
        ("film_metadata", t.film_metadata, "original_language", False),
    ]
    parts = []
    for table, df, col, integral in specs:
        value = _as_text_group(F.col(col), df.schema[col].dataType, integral)
        parts.append(
            df.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), value.alias("value"))
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


NUMERIC_COLUMNS = (
    ("flat_films", "duration"),
    ("flat_films", "title_year"),
    ("flat_films", "imdb_score"),
    ("film_metadata", "runtime"),
    ("film_metadata", "vote_average"),
)


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    Quartiles use Spark's exact ``percentile``, which keeps one counter per
    distinct value rather than every row.
    """
    t = Tables(spark, root)
    parts = []
    for table, col in NUMERIC_COLUMNS:
        df = getattr(t, table)
        v = F.col(col).cast("double")
        parts.append(
            df.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), v.alias("v")).where(
                F.col("v").isNotNull() & ~F.isnan("v")
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    agg = stacked.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.max("v").alias("max"),
    )
    return agg.select(
        "table_name", "column_name", "n", "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
        "max",
    )


TEXT_SUMMARY_COLUMNS = ("id", "title", "original_language", "release_date", "genres", "production_countries", "overview")


def text_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column of film metadata."""
    m = Tables(spark, root).film_metadata
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_SUMMARY_COLUMNS])
    )
    pairs = m.select(stack.alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    freq = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))
    per_col = freq.groupBy("column_name").agg(
        F.sum("freq").alias("n"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.min(F.struct((-F.col("freq")).alias("nf"), F.col("value"))).alias("top"),
    )
    names = spark.createDataFrame([(c,) for c in TEXT_SUMMARY_COLUMNS], "column_name string")
    return names.join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.col("top.value").alias("top"),
        (-F.col("top.nf")).cast("bigint").alias("freq"),
    )


CATALOG_SOURCES = ("flat_films", "film_metadata", "film_credits", "film_pages", "film_lookups")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null (or NaN) count per column of every catalog source, one scan per table."""
    t = Tables(spark, root)
    out = None
    for table in CATALOG_SOURCES:
        df = getattr(t, table)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, T.DoubleType) else c.isNull()
            aggs.append(F.count(F.when(missing, 1)).alias(f"n_{f.name}"))
        wide = df.agg(*aggs)
        long = wide.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_{f.name}").alias("nulls")) for f in df.schema.fields]
                )
            ).alias("p"),
            "_rows",
        ).select(F.lit(table).alias("table_name"), "p.column_name", "p.nulls", F.col("_rows").alias("rows"))
        out = long if out is None else out.unionByName(long)
    return out


def genre_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genre words of the flat catalog in order of first appearance."""
    flat = normalise_flat(Tables(spark, root).flat_films)
    pieces = flat.select("source_row", F.posexplode(F.split("genres", " ", -1)).alias("pos", "token"))
    first = pieces.groupBy("token").agg(F.min(F.struct("source_row", "pos")).alias("f")).select(
        "token", F.col("f.source_row").alias("first_row"), F.col("f.pos").cast("int").alias("first_pos")
    )
    ordered = add_row_index(first, [F.col("first_row"), F.col("first_pos")], "ord")
    return ordered.select("token", F.col("ord").cast("int").alias("ord"), "first_row", "first_pos")


def flat_head_tail(spark: SparkSession, root: str) -> DataFrame:
    """The first and last five flat catalog rows in file order, with their positions."""
    flat = normalise_flat(Tables(spark, root).flat_films).select("source_row", "movie_title", "title_year")
    total = flat.count()
    k = HEAD_TAIL_ROWS
    head = flat.orderBy(F.col("source_row").asc()).limit(k).collect()
    tail = flat.orderBy(F.col("source_row").desc()).limit(k).collect()
    rows = [("head", i, r["source_row"], r["movie_title"], r["title_year"]) for i, r in enumerate(head)]
    rows += [("tail", total - 1 - i, r["source_row"], r["movie_title"], r["title_year"]) for i, r in enumerate(tail)]
    return spark.createDataFrame(
        rows, "part string, pos bigint, source_row bigint, movie_title string, title_year int"
    )


def flat_row_slice(spark: SparkSession, root: str) -> DataFrame:
    """Flat catalog rows at positions 100 to 199 in file order."""
    flat = normalise_flat(Tables(spark, root).flat_films)
    indexed = add_row_index(flat.select("source_row", "movie_title"), [F.col("source_row")], "pos")
    return indexed.where(F.col("pos").between(SLICE_START, SLICE_STOP - 1)).select("pos", "source_row", "movie_title")


def _complete_candidates(spark: SparkSession, root: str) -> DataFrame:
    return complete_rows(catalog_candidates(Tables(spark, root)))


def catalog_source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per title: complete rows contributed by each source and the winning source."""
    n = {s: F.count(F.when(F.col("source") == s, 1)) for s in SOURCE_PRECEDENCE}
    return _complete_candidates(spark, root).groupBy("movie_title").agg(
        *[n[s].alias(f"{s}_rows") for s in ("flat", "nested", "page")],
        F.coalesce(*[F.when(n[s] > 0, s) for s in SOURCE_PRECEDENCE]).alias("winner"),
    )


def remake_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Titles collapsed by title-only deduplication although their rows carry different years."""
    rows = _complete_candidates(spark, root)
    g = rows.groupBy("movie_title").agg(
        F.array_sort(F.collect_set("title_year")).alias("years"), F.count(F.lit(1)).alias("rows")
    )
    return g.where(F.size("years") >= 2)


def top_actors(spark: SparkSession, root: str, k: int = TOP_ACTORS) -> DataFrame:
    """The k actors in the most catalog films (ties by name), ranked 1..k."""
    c = build_catalog(spark, root)
    names = c.select(
        "movie_title",
        F.explode(F.array("actor_1_name", "actor_2_name", "actor_3_name")).alias("actor"),
    ).where(F.col("actor").isNotNull() & ~F.col("actor").isin(BLANK, "", UNKNOWN))
    films = names.distinct().groupBy("actor").agg(F.count(F.lit(1)).alias("films"))
    best = films.orderBy(F.col("films").desc(), F.col("actor").asc()).limit(k).collect()
    rows = [(i + 1, r["actor"], r["films"]) for i, r in enumerate(best)]
    return spark.createDataFrame(rows, "rank int, actor string, films bigint")


def genre_year_counts(spark: SparkSession, root: str) -> DataFrame:
    c = build_catalog(spark, root)
    words = F.array_distinct(F.filter(F.split("genres", " ", -1), lambda w: w != ""))
    return (
        c.select(F.explode(words).alias("genre"), "title_year", "movie_title")
        .groupBy("genre", "title_year")
        .agg(F.count(F.lit(1)).alias("films"))
    )


__all__ = [
    "CATALOG_COLUMNS", "catalog_source_overlap", "catalog_stage_counts", "flat_head_tail",
    "flat_row_slice", "genre_vocabulary", "genre_year_counts", "null_profile", "numeric_summary",
    "remake_collisions", "text_summary", "top_actors", "value_frequencies",
]
