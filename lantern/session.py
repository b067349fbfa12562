"""Spark session helpers.

Jobs never pick storage locations on their own: every persisted table and every
streaming checkpoint lives under the shared folder the cluster names in
``spark.checkpoint.dir``. :func:`storage_root` reads that setting.
"""

from __future__ import annotations

import hashlib
import os
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# Settings that matter at scale: AQE re-plans joins and partition counts at
# runtime, splits skewed join partitions and turns small join sides into
# broadcasts only after measuring them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored pages can be large; smaller Arrow batches bound Python worker memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.ui.enabled": "false",
}


def build_session(
    app: str = "lantern",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's defaults.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not current_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def current_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder named by the session, or None."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        # SparkContext appends a random sub-folder; keep the configured parent.
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        return configured or os.path.dirname(found.rstrip("/"))
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


# Bumped whenever the on-disk layout of persisted tables or streaming state
# changes, so new code never resumes from state written in an older layout.
STORAGE_LAYOUT = "layout-4"
# Optional session setting that separates independent runs over the same input
# (for instance timing runs); monthly production runs share the default.
NAMESPACE_CONF = "spark.lantern.namespace"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder; when the cluster names none, one under the warehouse directory.

    The warehouse directory is the session's shared table storage, so the
    fallback is as durable as the tables themselves. A warehouse on the local
    disk of one machine only serves a session that runs on that machine; on a
    cluster this raises an error instead.
    """
    found = current_checkpoint_dir(spark)
    if found:
        return found
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    master = spark.sparkContext.master
    if urlsplit(warehouse).scheme in ("", "file") and not (master == "local" or master.startswith("local[")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def storage_root(spark: SparkSession, source_root: str | None = None) -> str:
    """Shared folder for persisted tables and streaming checkpoints.

    When ``source_root`` is given, the result is a sub-folder keyed by it, so
    jobs over different input folders never share output tables; streaming
    jobs over the same folder resume from their checkpoints.
    """
    base = ensure_checkpoint_dir(spark)
    namespace = spark.conf.get(NAMESPACE_CONF, "default")
    base = f"{base.rstrip('/')}/lantern/{STORAGE_LAYOUT}/{namespace}"
    if source_root is None:
        return base
    place = source_root.rstrip("/") if urlsplit(source_root).scheme else os.path.abspath(source_root)
    key = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{base}/{key}"
