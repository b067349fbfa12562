"""Partitions small enough to group in memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from lantern.operators.joins import estimated_bytes

# Estimated size of a partition: for a file scan the size of the files read. Ids can take fifty times that when grouped.
PART_BYTES = 4 * 1024 * 1024
# More partitions than this cost more than they save; beyond some 80 GB of files they grow instead.
MOST_PARTS = 20_000
# Estimates from here on mean that Spark doesn't know the size.
UNKNOWN_BYTES = 1 << 60


def part_count(df: DataFrame) -> int:
    """Into how many partitions :func:`in_parts` deals ``df``."""
    size = estimated_bytes(df)
    if size >= UNKNOWN_BYTES:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(size / PART_BYTES)), MOST_PARTS)


def in_parts(df: DataFrame, *keys: str) -> DataFrame:
    """The same rows, dealt by ``keys`` into as many partitions as their estimated size asks for.

    An aggregation right after a scan first groups every file split by itself. Where nearly each row is a
    group of its own, that only holds the whole split in memory. After this step, an aggregation by ``keys``
    and any further columns needs no other shuffle, and the memory of its tasks doesn't grow with the table.
    """
    return df.repartition(*keys) if estimated_bytes(df) >= UNKNOWN_BYTES else df.repartition(part_count(df), *keys)
