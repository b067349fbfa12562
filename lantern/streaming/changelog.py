"""Keyed tables kept current by streaming micro-batches, as an append-only changelog.

Each micro-batch of a streaming aggregation (update mode) carries the full new
values of the keys it changed. A batch is written once into its own folder,
``<table>/batch=<id>/attempt=<uuid>``; a replayed batch (after a restart)
writes the same rows again into a new attempt, and readers use one committed
attempt per batch, so nothing is counted twice. The current table is the row
of each key from its latest batch. Writing costs only the changed rows, not a
rewrite of the table.

Now and then a batch also gets a snapshot: all that the batches up to it say,
merged. Readers start at the latest committed snapshot, so a read costs one
snapshot and the batches since. The batches before it stay, and a stop while a
snapshot is written leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.sources.sinks import hadoop_fs

# A snapshot is written with every so many batches.
SNAPSHOT_EVERY = 20
_SNAPSHOT = "attempt=snapshot-"


def append_changes(table_dir: str, changed: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's changed rows as a new attempt of that batch."""
    path = f"{table_dir.rstrip('/')}/batch={batch_id:012d}/attempt={uuid.uuid4().hex[:12]}"
    changed.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def committed_batches(spark: SparkSession, table_dir: str, before: int | None = None) -> list[str]:
    """The latest snapshot and one committed attempt folder for each batch after it, in batch order.

    With ``before``, only what earlier batches wrote.
    """
    fs, jpath = hadoop_fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for batch in sorted(fs.listStatus(jpath), key=lambda s: s.getPath().getName(), reverse=True):
        if not (batch.isDirectory() and batch.getPath().getName().startswith("batch=")):
            continue
        if before is not None and int(batch.getPath().getName().removeprefix("batch=")) >= before:
            continue
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(batch.getPath())
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        snapshots = [a for a in attempts if a.rsplit("/", 1)[-1].startswith(_SNAPSHOT)]
        if attempts:
            out.append((snapshots or attempts)[0])
        if snapshots:
            break
    return out[::-1]


def write_snapshot(
    spark: SparkSession, table_dir: str, batch_id: int, merge: Callable[[DataFrame], DataFrame], partition_by: Sequence[str] = ()
) -> None:
    """After every ``SNAPSHOT_EVERY`` batches, write what ``merge`` makes of the table's rows as a snapshot of ``batch_id``."""
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        parts = committed_batches(spark, table_dir, before=batch_id + 1)
        rows = spark.read.option("basePath", table_dir).parquet(*parts).drop("batch", "attempt")
        path = f"{table_dir.rstrip('/')}/batch={batch_id:012d}/{_SNAPSHOT}{uuid.uuid4().hex[:12]}"
        merge(rows).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key from its latest batch."""
    latest = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col("_batch").desc())
    return changes.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r")


def keep_current(table_dir: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that appends changed rows to a keyed table and takes its snapshots."""

    def write(changed: DataFrame, batch_id: int) -> None:
        append_changes(table_dir, changed, batch_id)
        write_snapshot(changed.sparkSession, table_dir, batch_id, lambda rows: latest_rows(rows, keys))

    return write


def current_rows(spark: SparkSession, table_dir: str, keys: Sequence[str], ddl: str) -> DataFrame:
    """The latest row of every key across all committed batches."""
    paths = committed_batches(spark, table_dir)
    columns = [c.strip().split(" ")[0] for c in ddl.split(",")]
    if not paths:
        return spark.createDataFrame([], ddl)
    return latest_rows(spark.read.parquet(*paths), keys).select(*columns)
