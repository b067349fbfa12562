"""Import of CSV files as partners deliver them, into typed tables.

Such files say "nothing here" in many ways. Every cell is read as text first, so
that the same markers count in all columns, quoted or not, before a cell takes
its column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lantern.session import storage_root
from lantern.sources.csv_io import READ_OPTIONS
from lantern.sources.sinks import replace_and_read
from lantern.sources.tables import SCHEMAS

# A cell of exactly this text is null, as is an empty one. Case and spaces count.
NULL_MARKERS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)
FILM_FILES = ("flat_films", "film_metadata", "film_credits")


def read_delivered_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a headed, comma-separated file (or a folder of such files) with the types of ``schema``.

    Columns are taken in the order of ``schema``. Quotes are doubled inside quoted cells; all other
    characters, line breaks and backslashes among them, count as they stand. A row with too many or too few
    cells, or a cell that its column's type can't hold, is an error. Since cells may hold line breaks, one
    task reads one file; large deliveries should come as several files.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    cells = spark.read.schema(as_text).options(**READ_OPTIONS).csv(path)
    return cells.select(
        *[F.when(~F.col(f"`{f.name}`").isin("", *NULL_MARKERS), F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name) for f in schema]
    )


def import_film_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Typed tables of the delivered film files, ``<name>.csv`` in ``folder``; each replaces the one imported before."""
    out = f"{storage_root(spark, folder)}/imported"
    return {name: replace_and_read(read_delivered_csv(spark, f"{folder}/{name}.csv", SCHEMAS[name]), f"{out}/{name}") for name in FILM_FILES}
