"""Column-expression builders for rule tables: keyword classifiers, bands, flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(col: Column, needles: Sequence[str]) -> Column:
    """True when ``col`` contains any of the literal ``needles`` (no patterns)."""
    out = None
    for n in needles:
        c = F.instr(col, n) > 0
        out = c if out is None else (out | c)
    return out


def classify(col: Column, rules: Sequence[tuple[str, Column]], default: str) -> Column:
    """First matching rule wins; a null test falls through to the next rule."""
    expr = None
    for label, test in rules:
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def band(col: Column, edges: Sequence[int], labels: Sequence[str], missing: str) -> Column:
    """Half-open bands ``[edges[i], edges[i+1])``; the last band is open-ended.

    Values below the first edge or null get ``missing``.
    """
    expr = F.when(col.isNull() | (col < F.lit(edges[0])), F.lit(missing))
    for i, label in enumerate(labels):
        if i + 1 < len(edges):
            expr = expr.when(col < F.lit(edges[i + 1]), F.lit(label))
        else:
            expr = expr.otherwise(F.lit(label))
    return expr


def flag(test: Column) -> Column:
    """0/1 integer flag; a null test is 0."""
    return F.when(test, F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_set(name: str) -> Column:
    return F.col(name) == F.lit(1)
