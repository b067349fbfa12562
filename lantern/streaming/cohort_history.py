"""Cohort history per patient, to which each claim load is merged once.

The table's versions hold two things that are committed together: the history and
the list of loads it contains. A load is the part of one claim file that was
loaded within one half-year. A run reads only files that the current version does
not contain, so old claims are never read again, and claims that arrive late in
an old half-year still count, since they come in a new file. A stop between two
merges loses nothing: the next run goes on behind the last committed load. If a
file that was merged has changed or gone, the history is built anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.functions.dates import utc_date
from lantern.operators.joins import broadcast_if_small
from lantern.plans.funnel import primary_code_sets
from lantern.session import storage_root
from lantern.sources.scratch import Scratch
from lantern.sources.sinks import current_version, hadoop_fs, publish_table
from lantern.sources.tables import SCHEMAS, Tables, table_path

KEYS = ["patient_id", "cohort"]
HISTORY_DDL = "patient_id string, cohort string, events bigint, first_date date, last_date date, last_loaded_at timestamp"
# Rows of the two parts share one table, so that one commit covers both.
VERSION_DDL = HISTORY_DDL + ", file string, half_year int, part string"
WHOLE_FILE = -1


def claim_files(spark: SparkSession, root: str) -> dict[str, str]:
    """The claim files under ``root``, each with a mark that changes when the file does."""
    fs, path = hadoop_fs(spark, table_path(root, "claims"))
    found, files = {}, fs.listFiles(path, True)
    while files.hasNext():
        f = files.next()
        if f.getPath().getName().endswith(".parquet"):
            found[f.getPath().toString()] = f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}"
    return found


def half_year(ts: Column) -> Column:
    """Number of a timestamp's half-year (UTC); 0 for null."""
    day = utc_date(ts)
    return F.coalesce(F.year(day) * 2 + F.when(F.month(day) > 6, 1).otherwise(0), F.lit(0))


def summarise(events: DataFrame) -> DataFrame:
    return events.groupBy("half_year", *KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Combine summaries of disjoint claim sets."""
    return summaries.groupBy(*KEYS).agg(
        F.sum("events").alias("events"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


class CohortHistory:
    """The published history of the claims under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.table = f"{storage_root(spark, root)}/cohort_history"

    def _part(self, name: str) -> DataFrame:
        version = current_version(self.spark, self.table)
        if version is None:
            return self.spark.createDataFrame([], VERSION_DDL)
        return self.spark.read.schema(VERSION_DDL).parquet(version).where(F.col("part") == name)

    def rows(self) -> DataFrame:
        return self._part("history").select(*[c.split()[0] for c in HISTORY_DDL.split(", ")])

    def loads(self) -> set[tuple[str, int]]:
        """``(file mark, half-year)`` of each merged load; a file that is merged as a whole also has ``WHOLE_FILE``."""
        return {tuple(r) for r in self._part("loads").select("file", "half_year").collect()}

    def _commit(self, history: DataFrame, loads: set[tuple[str, int]]) -> None:
        listed = self.spark.createDataFrame(sorted(loads), "file string, half_year int").withColumn("part", F.lit("loads"))
        both = history.withColumn("part", F.lit("history")).unionByName(listed, allowMissingColumns=True)
        publish_table(both, self.table, partition_by=["part"])

    def update(self) -> int:
        """Merge all loads that are new, the oldest half-year first; returns how many there were."""
        files, applied = claim_files(self.spark, self.root), self.loads()
        history = self.rows()
        if {mark for mark, _ in applied} - set(files.values()):
            applied, history = set(), self.rows().limit(0)
        fresh = {path: mark for path, mark in files.items() if (mark, WHOLE_FILE) not in applied}
        if not fresh:
            return 0
        # Half-years that an interrupted run has merged are left out, for the files that it knew.
        groups: dict[frozenset[int], list[str]] = {}
        for path, mark in fresh.items():
            groups.setdefault(frozenset(h for m, h in applied if m == mark), []).append(path)
        claims = None
        for done, paths in groups.items():
            rows = self.spark.read.schema(SCHEMAS["claims"]).parquet(*paths).withColumn("half_year", half_year(F.col("loaded_at")))
            rows = rows.where(~F.col("half_year").isin(*done)) if done else rows
            claims = rows if claims is None else claims.unionByName(rows)
        sets = primary_code_sets(Tables(self.spark, self.root).code_master).where(F.col("code").isNotNull())
        scratch = Scratch(self.spark, "cohort-history")
        new = scratch.keep(summarise(claims.where(F.col("code").isNotNull()).join(broadcast_if_small(sets), "code")), "loads")
        half_years = sorted(r[0] for r in new.select("half_year").distinct().collect())
        for n, h in enumerate(half_years, 1):
            history = merge_summaries(history.unionByName(new.where(F.col("half_year") == h).drop("half_year")))
            applied = applied | {(mark, h) for mark in fresh.values()}
            self._commit(history, applied if n < len(half_years) else self._finished(applied, fresh))
            history = self.rows()
        if not half_years:
            self._commit(history, self._finished(applied, fresh))
        scratch.drop("loads")
        return len(half_years)

    @staticmethod
    def _finished(applied: set[tuple[str, int]], fresh: dict[str, str]) -> set[tuple[str, int]]:
        """One entry per file suffices once all of it is merged."""
        marks = set(fresh.values())
        return {a for a in applied if a[0] not in marks} | {(mark, WHOLE_FILE) for mark in marks}


def cohort_history_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Events, first and last dates per patient and cohort, after merging the claim loads that are new since the last run."""
    history = CohortHistory(spark, root)
    history.update()
    return history.rows()
