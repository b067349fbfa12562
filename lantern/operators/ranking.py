"""Top-of-group selection: dominant values, keep-last and ranked winners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_row_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per ``keys``: the first under ``order``.

    ``order`` must be total for deterministic results. Catalyst turns the
    ``row_number() = 1`` filter into a group limit below the window, so each
    task keeps one row per key instead of sorting whole groups.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def tied_top_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """All rows that tie for first place under ``order`` within ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per ``keys``: the last one in ``order`` (append order)."""
    return top_row_per_group(df, keys, [F.col(c).desc_nulls_last() for c in order])


def dominant(
    df: DataFrame,
    entity: Sequence[str],
    attrs: Sequence[str],
    distinct_on: str,
    count_name: str = "n",
) -> DataFrame:
    """Per ``entity``, the ``attrs`` combination carrying the most distinct ``distinct_on``.

    Ties go to the smallest ``attrs`` values in order, nulls last. Repeats of a
    counted value are dropped before the shuffle, so a hot entity or attribute
    value is combined map-side.
    """
    counted = df.groupBy(*entity, *attrs).agg(F.countDistinct(distinct_on).alias(count_name))
    order = [F.col(count_name).desc()] + [F.col(a).asc_nulls_last() for a in attrs]
    return top_row_per_group(counted, entity, order)
