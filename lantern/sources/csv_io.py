"""Headed CSV files that read back exactly what was written.

Spark's CSV writer trims white space and writes empty strings and nulls alike
unless told otherwise. These options keep leading and trailing spaces, quote
values holding commas, quotes or newlines, and keep the empty string distinct
from null: null is an unquoted empty field, the empty string is ``""``. The
reader's null marker is a control character that never occurs in the data, so
only an unquoted empty field reads back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lantern.sources.sinks import publish_table, read_published

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",
    "emptyValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}
# Header name of the unnamed row-index column.
INDEX_HEADER = ""


def write_csv(df: DataFrame, table_dir: str, index_col: str | None = None) -> str:
    """Publish ``df`` as a headed CSV; ``index_col`` is written first under an empty header."""
    out = df
    if index_col is not None:
        rest = [c for c in df.columns if c != index_col]
        out = df.select(df[index_col].alias(INDEX_HEADER), *rest)
    return publish_table(out, table_dir, fmt="csv", options=WRITE_OPTIONS)


def read_csv(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Read the current version of a CSV table with an explicit schema."""
    return read_published(spark, table_dir, fmt="csv", schema=schema, options=READ_OPTIONS)
