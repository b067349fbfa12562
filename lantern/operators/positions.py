"""Row positions without a single-task global window.

``add_row_index`` gives a dense 0-based position under a total order. Rows are
range-partitioned on the order, numbered inside each partition, and shifted by
the row counts of the partitions before them; only one count per partition
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.sources.scratch import Scratch


def add_row_index(df: DataFrame, order: Sequence[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Append ``name``: the dense 0-based position of each row under ``order``.

    ``order`` must be total (no ties) for the positions to be reproducible.
    The numbered frame is written out so positions cannot change if a lost
    partition is recomputed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(max(1, n), *order).sortWithinPartitions(*order)
    numbered = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    numbered = Scratch(spark, "positions").keep(numbered, "rows")
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running, row["first"]))
        running += row["n"]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    table = spark.createDataFrame(offsets, "_pid int, _offset bigint, _first bigint")
    return (
        numbered.join(F.broadcast(table), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_pid", "_mid", "_offset", "_first")
    )
