"""Streaming jobs resume after a stop: files arriving later are added once, earlier ones never again."""

import os
import shutil
import tempfile
import uuid

import oracle
from pyspark.sql import functions as F

from lantern.streaming import claims_stream
from lantern.streaming import streaming_sql as ss


def test_resume_after_stop(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    claims = spark.read.parquet(os.path.join(source, "claims.parquet"))
    cut = claims.select(F.percentile_approx(F.unix_seconds("loaded_at"), 0.5)).first()[0]
    early = claims.where(F.unix_seconds("loaded_at") <= cut)
    late = claims.where(F.unix_seconds("loaded_at") > cut)
    early.coalesce(1).write.parquet(os.path.join(landing, "stage-0"))
    late.coalesce(1).write.parquet(os.path.join(landing, "stage-1"))
    spark.conf.set("spark.lantern.namespace", f"restart-{uuid.uuid4().hex[:8]}")
    try:
        def land(stage, name):
            folder = os.path.join(landing, stage)
            part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
            shutil.copyfile(os.path.join(folder, part), os.path.join(landing, name))

        shutil.copyfile(os.path.join(source, "code_master.parquet"), os.path.join(landing, "code_master.parquet"))
        land("stage-0", "claims-000.parquet")
        assert claims_stream.streaming_cohort_flags(spark, landing).count() > 0
        first = claims_stream.claims_ingest(spark, landing).count()
        first_counts = claims_stream.streaming_monthly_counts(spark, landing).count()
        assert first > 0 and first_counts > 0
        land("stage-1", "claims-001.parquet")
        clean = oracle.rows_of_spark(claims_stream.claims_ingest(spark, landing))
        counts = oracle.rows_of_spark(claims_stream.streaming_monthly_counts(spark, landing))
        flags = oracle.rows_of_spark(claims_stream.streaming_cohort_flags(spark, landing))
        # The single-batch answer over all rows.
        con = oracle.duck(source)
        assert clean == oracle.rows_of_sql(con, ss.CLEAN_CLAIMS)
        assert counts == oracle.rows_of_sql(con, ss.MONTHLY_CLAIM_VOLUME)
        assert flags == oracle.rows_of_sql(con, ss.ALL_TIME_COHORT_EVENTS)
        again = claims_stream.claims_ingest(spark, landing).count()
        assert again == len(clean)
    finally:
        spark.conf.unset("spark.lantern.namespace")


def test_overlapping_arrivals_lose_nothing(spark, data_dir):
    """Claims dealt over five files regardless of arrival time, in small batches, equal the single-batch answer; so does a folder."""
    source = os.path.join(data_dir, "sf0.01")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    claims = spark.read.parquet(os.path.join(source, "claims.parquet"))
    claims.repartition(5).write.parquet(os.path.join(landing, "claims.parquet"))
    spark.conf.set("spark.lantern.namespace", f"overlap-{uuid.uuid4().hex[:8]}")
    spark.conf.set(claims_stream.FILES_CONF, "1")
    try:
        con = oracle.duck(source)
        assert oracle.rows_of_spark(claims_stream.claims_ingest(spark, landing)) == oracle.rows_of_sql(con, ss.CLEAN_CLAIMS)
        assert oracle.rows_of_spark(claims_stream.streaming_monthly_counts(spark, landing)) == oracle.rows_of_sql(con, ss.MONTHLY_CLAIM_VOLUME)
    finally:
        spark.conf.unset("spark.lantern.namespace")
        spark.conf.unset(claims_stream.FILES_CONF)
