"""Eligibility over time against one funnel run per month."""

import datetime as dt
import os

import oracle
import pytest

from lantern.plans import eligibility_history as eh
from lantern.plans.funnel_sql import ELIGIBILITY_FUNNEL


def month_after(day: dt.date) -> dt.date:
    return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def replayed(root: str) -> list[tuple]:
    """The whole funnel once per month, each time over the claims loaded by then."""
    con = oracle.duck(root)
    con.execute("CREATE TABLE all_claims AS SELECT * FROM claims")
    month, last = con.execute("SELECT min(service_date), max(service_date) FROM claims WHERE feed = 'rx_obesity'").fetchone()
    month, before, changes = month.replace(day=1), set(), []
    while month <= last:
        con.execute(f"CREATE OR REPLACE VIEW claims AS SELECT * FROM all_claims WHERE loaded_at < '{month_after(month)}'")
        now = {r[0] for r in con.execute(f"SELECT patient_id FROM ({ELIGIBILITY_FUNNEL}) WHERE final_eligible = 1").fetchall()}
        changes += [(month.isoformat(), p, "gained") for p in now - before] + [(month.isoformat(), p, "lost") for p in before - now]
        month, before = month_after(month), now
    return sorted(changes, key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_equals_monthly_runs(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    found = oracle.rows_of_spark(eh.eligibility_history(spark, root))
    assert found and found == replayed(root)


def test_history_over_many_years(spark, tmp_path, data_dir):
    """Runs beyond sixty months continue in a second long; made-up claims of one patient, one of them loaded late."""
    root = os.path.join(data_dir, "sf0.001")
    code = spark.read.parquet(f"{root}/code_master.parquet").where("list_name = 'obesity_dx' and code = 'E66.01'").first()
    day = lambda y, m, d=5: dt.date(y, m, d)
    rows = [("c0", 1, "rx_obesity", "9", "p", None, "none", day(2010, 1), 1, 1.0, dt.datetime(2010, 1, 6))]
    rows += [(f"c{y}", 1, "rx_obesity", "8", "p", None, "none", day(y, 6), 1, 1.0, dt.datetime(y, 6, 6)) for y in range(2010, 2022)]
    for served, loaded in ((day(2014, 10), dt.datetime(2014, 10, 9)), (day(2016, 5), dt.datetime(2017, 2, 1)), (day(2020, 12), dt.datetime(2020, 12, 31, 23, 59))):
        rows.append((f"d{served}", 1, "dx_diabetes", "7", None, None, code.code, served, None, None, loaded))
    for table in ("code_master", "patient_profile", "plans", "coverage_snapshots", "opt_in_sheet", "plan_crosswalk"):
        os.symlink(f"{root}/{table}.parquet", tmp_path / f"{table}.parquet")
    claims = spark.createDataFrame(rows, spark.read.parquet(f"{root}/claims.parquet").schema)
    claims.toPandas().to_parquet(tmp_path / "claims.parquet", coerce_timestamps="us")
    found = oracle.rows_of_spark(eh.eligibility_history(spark, str(tmp_path)))
    assert len(found) == 3 and found == replayed(str(tmp_path))


def test_history_without_pharmacy_claims(spark, tmp_path, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for table in ("code_master", "patient_profile"):
        os.symlink(f"{root}/{table}.parquet", tmp_path / f"{table}.parquet")
    spark.read.parquet(f"{root}/claims.parquet").where("feed = 'dx_diabetes'").write.parquet(f"{tmp_path}/claims.parquet")
    assert eh.eligibility_history(spark, str(tmp_path)).collect() == []
