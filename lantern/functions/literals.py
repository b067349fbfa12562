"""Decode text holding Python list-of-dict literals into typed Spark arrays.

The text is turned into JSON inside the JVM with regular expressions: the
bare words ``None``, ``True`` and ``False`` are rewritten only outside string
literals (so a name containing "None" is left alone), ``\\xNN`` escapes become
``\\u00NN``, and ``from_json`` parses the result with single quotes allowed.
Text that is null, truncated or not a list decodes to null.

The few texts whose Python reading may differ from that JSON, such as those with
rare escapes, trailing commas or anything behind a closing bracket, are read by
Python itself in Arrow batches.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A single- or double-quoted Python string literal (possessive, so long values
# do not build deep regex backtracking stacks).
_STRING = r"'(?:[^'\\]++|\\.)*+'" + "|" + r'"(?:[^"\\]++|\\.)*+"'
# \xNN not preceded by an odd number of backslashes.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
# Python's bare words and their JSON spellings.
_BARE_WORDS = (("None", "null"), ("True", "true"), ("False", "false"))
# A rare escape, a comma before a closing bracket, a bracket closed before the end, or JSON's own bare words.
_NEEDS_PYTHON = r"""\\[^'"\\nrtxu]|,\s*[\]}]|\](?!\s*$)|\b(?:null|true|false|NaN|Infinity)\b"""

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}


def _outside_strings(word: str) -> str:
    """Regex for the next bare ``word``: ``\\G`` continues from the previous match and the
    prefix group skips whole string literals, so a word inside a string never matches."""
    head, tail = word[0], word[1:]
    prefix = rf"""(?:[^'"{head}]++|{head}(?!{tail}\b)|{_STRING})*+"""
    return rf"\G({prefix})\b{word}\b"


def _read_by_python(text: Column) -> Column:
    """JSON of a Python list literal; null when ``text`` is null or no such literal."""

    def as_json(literal: str | None) -> str | None:
        try:
            value = ast.literal_eval(literal.strip())
            return json.dumps(value) if isinstance(value, list) else None
        except (AttributeError, ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
            return None

    @F.pandas_udf("string")
    def read(literals: pd.Series) -> pd.Series:
        return literals.map(as_json).astype(object)

    return read(text)


def literal_to_json(text: Column) -> Column:
    """JSON text equivalent to a Python list literal; null when the text is not a list."""
    out = text
    for word, json_word in _BARE_WORDS:
        out = F.when(F.instr(out, word) > 0, F.regexp_replace(out, _outside_strings(word), rf"$1{json_word}")).otherwise(out)
    out = F.when(F.instr(out, "\\x") > 0, F.regexp_replace(out, _HEX_ESCAPE, r"$1\\u00$2")).otherwise(out)
    looks_like_list = F.trim(text).startswith("[") & F.trim(text).endswith("]")
    odd = looks_like_list & text.rlike(_NEEDS_PYTHON)
    # Python gets nulls for all other rows, so their texts stay in the JVM.
    return F.when(odd, _read_by_python(F.when(odd, text))).when(looks_like_list, out)


def with_columns_once(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add costly columns so that each is evaluated once per row.

    Catalyst inlines a projected expression into every later filter and
    projection that reads it, which would decode the same text several
    times. Columns produced by a generator (``inline``) are opaque to that
    rewrite, so the decode runs exactly once.
    """
    packed = F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()])))
    return df.select(*df.columns, packed)


def decode_records(text: Column, element: T.StructType) -> Column:
    """``array<element>`` decoded from Python-literal text; null when undecodable."""
    return F.from_json(literal_to_json(text), T.ArrayType(element), _JSON_OPTIONS)


GENRE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
COUNTRY = T.StructType(
    [T.StructField("iso_3166_1", T.StringType()), T.StructField("name", T.StringType())]
)
CAST_MEMBER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("character", T.StringType()),
        T.StructField("order", T.IntegerType()),
    ]
)
CREW_MEMBER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("job", T.StringType()),
    ]
)
