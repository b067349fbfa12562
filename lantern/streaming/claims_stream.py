"""Structured Streaming jobs over arriving claim files.

Claims land as Parquet files in a folder; each job reads them as a stream with
the fixed claims schema, a bounded number of files per micro-batch, in arrival
order. A table may be one file, several files or a folder of files. State and
progress live in checkpoints under the shared storage root, so a stopped job
resumes where it left off and a rerun over the same files adds nothing.

Streaming state uses the RocksDB state store, which keeps large keyed state
on local disk instead of the executor heap.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lantern.operators.joins import broadcast_if_small
from lantern.operators.parts import in_parts, part_count
from lantern.plans.funnel import primary_code_sets
from lantern.session import storage_root
from lantern.streaming.changelog import append_changes, committed_batches, current_rows, keep_current, write_snapshot
from lantern.sources.tables import SCHEMAS, Tables

CLAIM_FILES = "claims*.parquet"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Session setting for the number of files in a micro-batch, and its default.
FILES_CONF, FILES_PER_BATCH = "spark.lantern.filesPerBatch", "64"


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def claims_stream(spark: SparkSession, root: str, files: str = CLAIM_FILES) -> DataFrame:
    """Claim files under ``root`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(SCHEMAS["claims"])
        .option("maxFilesPerTrigger", spark.conf.get(FILES_CONF, FILES_PER_BATCH))
        .option("latestFirst", "false")
        .parquet(f"{root.rstrip('/')}/{files}")
    )


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- ingest

CLEAN_SCHEMA = T.StructType(list(SCHEMAS["claims"].fields) + [T.StructField("service_month", T.DateType())])


# Months that are taken to share the partitions of a batch; with fewer, a partition holds more of each.
SHARED_MONTHS = 12


def unusable_reason():
    """Why a claim row cannot be used, or null when it can."""
    pid = F.col("patient_id")
    return (
        F.when(F.col("service_date").isNull(), F.lit("missing service_date"))
        .when(F.col("code").isNull(), F.lit("missing code"))
        .when(pid.isNull(), F.lit("missing patient_id"))
        .when(~pid.rlike(r"^[0-9]{1,15}\z"), F.lit("malformed patient_id"))
    )


def new_claims(fresh: DataFrame, known: DataFrame | None) -> DataFrame:
    """The distinct rows of ``fresh`` that ``known`` lacks, compared over every column.

    Each month is dealt into shares of bounded size by claim. Repeats meet within a share, whose rows fit
    in memory, and a month gets one file per share.
    """
    columns = fresh.columns
    rows = fresh.withColumn("old", F.lit(False))
    if known is not None:
        rows = rows.unionByName(known.select(*columns).withColumn("old", F.lit(True)))
    shares = math.ceil(part_count(rows) / SHARED_MONTHS)
    dealt = in_parts(rows.withColumn("share", F.pmod(F.xxhash64("claim_id"), F.lit(shares))), "service_month", "share")
    return dealt.groupBy(*columns, "share").agg(F.max("old").alias("old")).where(~F.col("old")).select(*columns)


def ingest_claims(spark: SparkSession, root: str, out: str) -> tuple[str, str]:
    """Stream claim files into a clean table (by service month) and a quarantine table, in one pass.

    Exact repeats share their service month. So each micro-batch is compared with
    what earlier ones wrote for its own months only, whatever order files arrive
    in, and no row is ever too late. A replayed micro-batch replaces its own rows.
    """
    clean_path, quarantine_path = f"{out}/claims_clean", f"{out}/claims_quarantine"
    columns = [f.name for f in SCHEMAS["claims"].fields]

    def add(rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("reason", unusable_reason()).persist()
        try:
            append_changes(quarantine_path, rows.where(F.col("reason").isNotNull()), batch_id)
            fresh = rows.where(F.col("reason").isNull()).select(*columns, F.trunc("service_date", "month").alias("service_month"))
            months = [r[0] for r in fresh.select("service_month").distinct().collect()]
            earlier = committed_batches(rows.sparkSession, clean_path, before=batch_id)
            known = _clean_claims(rows.sparkSession, clean_path, earlier).where(F.col("service_month").isin(months)) if earlier and months else None
            append_changes(clean_path, new_claims(fresh, known), batch_id, ["service_month"])
        finally:
            rows.unpersist()

    _run(claims_stream(spark, root).writeStream.foreachBatch(add), f"{out}/_ck/ingest")
    return clean_path, quarantine_path


def _clean_claims(spark: SparkSession, table: str, batches: list[str]) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).option("basePath", table).parquet(*batches).select(*[f.name for f in CLEAN_SCHEMA.fields])


def claims_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The clean claims table after taking in all files that have arrived."""
    clean_path, _ = ingest_claims(spark, root, storage_root(spark, root))
    batches = committed_batches(spark, clean_path)
    return _clean_claims(spark, clean_path, batches) if batches else spark.createDataFrame([], CLEAN_SCHEMA)


# ---------------------------------------------------------------- monthly volume


def monthly_volume(seen: DataFrame) -> DataFrame:
    """Lines, distinct claims and distinct patients per service month and feed.

    ``seen`` has ``service_month, feed, claim_id, patient_id`` and the number of ``lines`` of each row. Every
    id becomes a row of its own, so that one shuffle by id serves both distinct counts.
    """
    keys = ["service_month", "feed"]
    each = F.inline(F.array(
        F.struct(F.lit("claim").alias("kind"), F.col("claim_id").alias("id"), F.col("lines").alias("n")),
        F.struct(F.lit("patient").alias("kind"), F.col("patient_id").alias("id"), F.lit(0).cast("bigint").alias("n")),
    ))
    ids = in_parts(seen.select(*keys, each), "kind", "id").groupBy(*keys, "kind", "id").agg(F.sum("n").alias("n"))
    # Null ids count as lines only.
    return ids.groupBy(*keys).agg(
        F.sum("n").alias("lines"),
        F.count(F.when(F.col("kind") == "claim", F.col("id"))).alias("claims"),
        F.count(F.when(F.col("kind") == "patient", F.col("id"))).alias("patients"),
    )


def streaming_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, distinct claims and distinct patients per service month and feed, kept current.

    The stream keeps no state. Each micro-batch adds the claims and patients it
    holds to a table by service month, then counts the months it touched anew.
    So exact distinct counts take memory for one batch, however many ids there are.
    """
    out = storage_root(spark, root)
    seen_path, table = f"{out}/monthly_claims", f"{out}/monthly_counts"
    keys, ids = ["service_month", "feed"], ["claim_id", "patient_id"]

    def add(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        dated = rows.where(F.col("service_date").isNotNull()).withColumn("service_month", F.trunc("service_date", "month"))
        seen = in_parts(dated.select(*keys, *ids), *ids).groupBy(*keys, *ids).agg(F.count(F.lit(1)).alias("lines"))
        # Few files per month, but more for a month with very many claims.
        append_changes(seen_path, seen.hint("rebalance", "service_month"), batch_id, ["service_month"])
        parts = committed_batches(session, seen_path, before=batch_id + 1)
        stored = session.read.schema("feed string, claim_id string, patient_id string, lines bigint, _batch bigint, service_month date")
        known = stored.option("basePath", seen_path).parquet(*parts)
        months = [r[0] for r in known.where(F.col("_batch") == batch_id).select("service_month").distinct().collect()]
        keep_current(table, keys)(monthly_volume(known.where(F.col("service_month").isin(months))), batch_id)
        merge = lambda all_rows: all_rows.groupBy(*keys, *ids).agg(F.sum("lines").alias("lines"), F.max("_batch").alias("_batch"))
        write_snapshot(session, seen_path, batch_id, merge, ["service_month"])

    _run(claims_stream(spark, root).writeStream.foreachBatch(add), f"{out}/_ck/monthly_counts")
    return current_rows(spark, table, keys, "service_month date, feed string, lines bigint, claims bigint, patients bigint")


# ---------------------------------------------------------------- cohort flags


def streaming_cohort_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, person and primary cohort: events and first/last service date, kept current.

    The code sets are a small static table joined to the stream by broadcast.
    A streaming aggregation holds one state row per key; each micro-batch
    appends the changed keys' new values to the output changelog, so
    replaying a batch writes the same values again.
    """
    _use_rocksdb(spark)
    out = storage_root(spark, root)
    sets = primary_code_sets(Tables(spark, root).code_master).where(F.col("code").isNotNull())
    events = claims_stream(spark, root).where(F.col("code").isNotNull()).join(broadcast_if_small(sets), "code")
    keys = ["patient_id", "person_id", "cohort"]
    flags = events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    )
    table = f"{out}/streaming_cohort_flags"
    _run(
        flags.writeStream.outputMode("update").foreachBatch(keep_current(table, keys)),
        f"{out}/_ck/streaming_cohort_flags",
    )
    return current_rows(
        spark, table, keys,
        "patient_id string, person_id string, cohort string, events bigint, first_date date, last_date date",
    )


# ---------------------------------------------------------------- metadata upsert

METADATA_COLUMNS = [f.name for f in SCHEMAS["film_metadata"].fields]


def metadata_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Latest film-metadata row per film id, from a stream of metadata files.

    State keeps, per id, the row with the largest ``source_row`` and the
    number of rows seen; later rows win even when their fields are null.
    """
    _use_rocksdb(spark)
    out = storage_root(spark, root)
    stream = (
        spark.readStream.schema(SCHEMAS["film_metadata"])
        .option("maxFilesPerTrigger", spark.conf.get(FILES_CONF, FILES_PER_BATCH))
        .parquet(f"{root.rstrip('/')}/film_metadata*.parquet")
    )
    latest = stream.groupBy("id").agg(
        F.max_by(F.struct(*METADATA_COLUMNS), "source_row").alias("row"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*[F.col(f"row.{c}").alias(c) for c in METADATA_COLUMNS], "versions")
    table = f"{out}/film_metadata_latest"
    _run(
        latest.writeStream.outputMode("update").foreachBatch(keep_current(table, ["id"])),
        f"{out}/_ck/film_metadata_latest",
    )
    ddl = (
        "id string, source_row bigint, title string, original_language string, release_date string, "
        "runtime double, genres string, production_countries string, overview string, vote_average double, "
        "versions bigint"
    )
    return current_rows(spark, table, ["id"], ddl)
