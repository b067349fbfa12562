"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Plan-estimated size under which a join side is broadcast on purpose. Parquet columns can take
# several times their file size in memory, so this stays far below what an executor can hold.
BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
# Rows of a few numbers that are broadcast at most; about 10 MB in memory.
BROADCAST_LIMIT_ROWS = 200_000


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` ; for a file scan it is the size of the files, not that in memory."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_few(df: DataFrame, limit_rows: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``limit_rows`` rows; otherwise the join shuffles.

    For narrow written tables, which are cheap to count. Their files can be so much smaller than the
    rows in memory that Spark, going by file size, would gather millions of rows in the driver.
    """
    return F.broadcast(df) if df.count() <= limit_rows else df.hint("merge")


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated size is under the limit.

    Beyond the limit the join stays a shuffle join, and AQE may still convert
    it at runtime once the real size is measured.
    """
    try:
        small = estimated_bytes(df) <= limit_bytes
    except Exception:
        small = False
    return F.broadcast(df) if small else df
