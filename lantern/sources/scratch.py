"""Intermediate tables in the shared checkpoint folder.

Writing an intermediate result and reading it back cuts its lineage: a lost
executor costs the stage at hand, not the whole history. The files lie where
every executor sees them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lantern.session import storage_root
from lantern.sources.sinks import hadoop_fs


class Scratch:
    """Intermediate tables of one run, in a folder of their own."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = f"{storage_root(spark)}/scratch/{label}-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return the written copy; an older copy of that name goes."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self.drop(name)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this object wrote; unknown names are ignored."""
        for name in names:
            path = self._written.pop(name, None)
            if path:
                fs, jpath = hadoop_fs(self.spark, path)
                fs.delete(jpath, True)
