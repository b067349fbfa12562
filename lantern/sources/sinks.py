"""Persisted tables with atomic replacement.

A published table is a folder of versions, ``<base>/<name>/v<millis>-<id>``.
Spark's job commit writes ``_SUCCESS`` only after every file of a version is in
place, and readers always pick the newest version that has it. Replacing a
table therefore never exposes a half-written state, and a job that dies
mid-write leaves the previous version current. Old versions are left for a
retention job; nothing here deletes data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    fs, jpath = hadoop_fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(jpath):
        p = status.getPath()
        name = p.getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")
        ):
            found.append(p.toString())
    return sorted(found)


def publish_table(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> str:
    """Write ``df`` as the new current version of the table at ``table_dir``."""
    version = f"{table_dir.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(version)
    return version


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return versions[-1] if versions else None


def read_published(
    spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None, options: dict | None = None
) -> DataFrame:
    """Read the current version of a published table."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


def replace_and_read(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` and return the published copy, which cuts the lineage."""
    spark = df.sparkSession
    path = publish_table(df, table_dir, partition_by=partition_by)
    return spark.read.parquet(path)
