"""Tables that are kept current: what a run reads again, and what a stop in between leaves."""

import datetime as dt
import os
import shutil
import uuid

import oracle
import pytest

from lantern.plans.catalog import first_hits, normalise_nested
from lantern.sources.tables import SCHEMAS
from lantern.streaming import changelog, claims_stream
from lantern.streaming import streaming_sql as ss
from lantern.streaming.cohort_history import CohortHistory


@pytest.fixture
def landing(spark, data_dir, tmp_path):
    """A folder of claims as four files that arrive one by one, with loads of all half-years in each."""
    source = os.path.join(data_dir, "sf0.001")
    spark.read.parquet(f"{source}/claims.parquet").repartition(4).write.parquet(f"{tmp_path}/all")
    files = sorted(f for f in os.listdir(tmp_path / "all") if f.endswith(".parquet"))
    os.mkdir(tmp_path / "claims.parquet")
    shutil.copyfile(f"{source}/code_master.parquet", tmp_path / "code_master.parquet")

    def arrive(n):
        shutil.copyfile(tmp_path / "all" / files[n], tmp_path / "claims.parquet" / files[n])
        return tmp_path / "claims.parquet" / files[n]

    spark.conf.set("spark.lantern.namespace", f"incremental-{uuid.uuid4().hex[:8]}")
    yield str(tmp_path), arrive
    spark.conf.unset("spark.lantern.namespace")


def expected(root, sql):
    con = oracle.duck("/nowhere")
    for table, files in (("claims", "claims.parquet/*.parquet"), ("code_master", "code_master.parquet")):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{files}')")
    return oracle.rows_of_sql(con, sql)


def make_unreadable(path):
    """Other bytes under the same size and time: reading the file again would fail."""
    before = os.stat(path)
    path.write_bytes(b"x" * before.st_size)
    os.utime(path, ns=(before.st_atime_ns, before.st_mtime_ns))


def test_cohort_history_reads_each_claim_file_once(spark, landing):
    root, arrive = landing
    history = CohortHistory(spark, root)
    assert history.update() == 0 and history.rows().count() == 0
    first = arrive(0)
    assert history.update() > 1
    good = first.read_bytes()
    make_unreadable(first)
    assert history.update() == 0
    arrive(1)
    assert history.update() > 1
    found = oracle.rows_of_spark(history.rows())
    first.write_bytes(good)
    assert found == expected(root, ss.PATIENT_COHORT_HISTORY)
    # The first file now has another time, so the history is built anew.
    assert history.update() > 1 and oracle.rows_of_spark(history.rows()) == found


def test_cohort_history_goes_on_after_a_stop(spark, landing, monkeypatch):
    root, arrive = landing
    arrive(0)
    history, commit, commits = CohortHistory(spark, root), CohortHistory._commit, []

    def stop_at_third(self, *args):
        if len(commits) == 2:
            raise KeyboardInterrupt
        commits.append(commit(self, *args))

    monkeypatch.setattr(CohortHistory, "_commit", stop_at_third)
    with pytest.raises(KeyboardInterrupt):
        history.update()
    monkeypatch.setattr(CohortHistory, "_commit", commit)
    arrive(1)
    history.update()
    assert oracle.rows_of_spark(history.rows()) == expected(root, ss.PATIENT_COHORT_HISTORY)


def test_reads_start_at_the_latest_snapshot(spark, landing, monkeypatch):
    root, arrive = landing
    monkeypatch.setattr(changelog, "SNAPSHOT_EVERY", 2)
    write = changelog.write_snapshot
    for n in range(4):
        arrive(n)
        if n == 3:  # a stop while the second snapshot is due
            monkeypatch.setattr(changelog, "write_snapshot", lambda *a, **k: 1 / 0)
            with pytest.raises(Exception):
                claims_stream.streaming_cohort_flags(spark, root)
            monkeypatch.setattr(changelog, "write_snapshot", write)
        flags = claims_stream.streaming_cohort_flags(spark, root)
        assert oracle.rows_of_spark(flags) == expected(root, ss.ALL_TIME_COHORT_EVENTS)
        assert oracle.rows_of_spark(claims_stream.streaming_monthly_counts(spark, root)) == expected(root, ss.MONTHLY_CLAIM_VOLUME)
        table = f"{claims_stream.storage_root(spark, root)}/monthly_counts"
        assert [("snapshot" in p) for p in changelog.committed_batches(spark, table)] == [[False], [True], [True, False], [True]][n]


def test_a_patient_id_with_a_line_feed_is_unusable(spark):
    rows = spark.createDataFrame([("1", "x", dt.date(2024, 1, 1)), ("1\n", "x", dt.date(2024, 1, 1))], "patient_id string, code string, service_date date")
    assert [r[0] for r in rows.select(claims_stream.unusable_reason()).collect()] == [None, "malformed patient_id"]


def test_film_ids_and_dates_with_a_line_feed_match_nothing(spark):
    us = "[{'iso_3166_1': 'US', 'name': 'United States of America'}]"
    films = [(i, key, "T", "en", day, 100.0, "[]", us, None, None) for i, (key, day) in enumerate([("1", "2000-01-01"), ("1\n", "2000-01-01"), ("1", "2000-01-01\n")])]
    found = normalise_nested(spark.createDataFrame(films, SCHEMAS["film_metadata"]), spark.createDataFrame([(0, 1, "[]", "[]")], SCHEMAS["film_credits"]))
    assert [r.meta_row for r in found.collect()] == [0]


def test_the_body_fetched_last_wins(spark):
    genre = lambda name: '{"genres": [{"id": 1, "name": "%s"}]}' % name
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [("q", 0, 5, at(1), genre("A")), ("q", 0, 5, at(3), genre("C")), ("q", 0, 5, at(3), genre("D")), ("q", 0, 5, at(4), None), ("q", 1, 1, at(9), genre("B"))]
    assert [tuple(r) for r in first_hits(spark.createDataFrame(rows, SCHEMAS["film_lookups"])).collect()] == [("q", 5, "C")]
