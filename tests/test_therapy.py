"""Treatment episodes of made-up fills at the edges of the rules."""

import datetime as dt

from lantern.plans.therapy import therapy_episodes, therapy_persistence, treatment_pathways
from lantern.sources.tables import SCHEMAS

DAY = dt.date(2024, 1, 1)
CODES = [("obesity_drugs", "1", "A"), ("obesity_drugs", "1", "A"), ("obesity_drugs", "2", "B"), ("obesity_drugs", "12", "A"), ("obesity_drugs", "12", "B"),
         ("obesity_drugs", "3", None), ("diabetes_drugs", "4", "A")]


def tables(spark, tmp_path, fills):
    """``fills``: patient, claim, code, first day (counted from 0), days of supply, and the feed if it isn't the usual one."""
    rows = [
        (claim, 1, (*feed, "rx_obesity")[0], patient, None, None, code, None if at is None else DAY + dt.timedelta(at), supply, 1.0, dt.datetime(2024, 6, 1))
        for patient, claim, code, at, supply, *feed in fills
    ]
    spark.createDataFrame(rows, SCHEMAS["claims"]).write.mode("overwrite").parquet(f"{tmp_path}/claims.parquet")
    codes = [(lst, code, None, brand, None, None, None) for lst, code, brand in CODES]
    spark.createDataFrame(codes, SCHEMAS["code_master"]).write.mode("overwrite").parquet(f"{tmp_path}/code_master.parquet")
    return str(tmp_path)


def test_gaps_overlaps_and_repeats(spark, tmp_path):
    root = tables(spark, tmp_path, [
        ("p", "a", "1", 0, 10), ("p", "b", "1", 40, 5),  # 30 uncovered days between them
        ("q", "a", "1", 0, 10), ("q", "b", "1", 41, 5),  # 31 days
        ("r", "a", "1", 0, 90), ("r", "b", "1", 10, 5), ("r", "c", "1", 100, 1), ("r", "c", "1", 200, 1),  # a short fill within a long one
        ("s", "a", "1", 0, 10), ("s", "a", "1", 0, 10, "mx_obesity"), ("s", "a", "1", 0, 12),
        ("t", "a", "12", 0, 1), ("t", "b", "3", 0, 9), ("t", "c", "4", 0, 9), ("t", "d", "1", None, 9), ("t", "e", "1", 9, 0), ("t", "f", " 1", 9, 9), ("t", "g", "1", 9, None),
    ])
    found = sorted((r.patient_id, r.brand, (r.start_date - DAY).days, (r.end_date - DAY).days, r.covered_days, r.fills) for r in therapy_episodes(spark, root).collect())
    assert found == [
        ("p", "A", 0, 44, 15, 2), ("q", "A", 0, 9, 10, 1), ("q", "A", 41, 45, 5, 1), ("r", "A", 0, 100, 91, 3), ("r", "A", 200, 200, 1, 1),
        ("s", "A", 0, 11, 12, 1), ("t", "A", 0, 0, 1, 1), ("t", "B", 0, 0, 1, 1),
    ]


def test_pathways_and_persistence(spark, tmp_path):
    root = tables(spark, tmp_path, [
        ("p", "a", "2", 0, 10), ("p", "b", "1", 5, 5), ("p", "c", "2", 300, 5), ("q", "a", "12", 3, 10), ("r", "a", "2", 0, 20), ("r", "b", "1", 299, 2), ("s", "a", "1", 2, 1),
    ])
    assert {tuple(r) for r in treatment_pathways(spark, root).collect()} == {("B > A", 2), ("A+B", 1), ("A", 1)}
    found = {(r.brand, r.days): (r.at_risk, r.ended, round(r.persistence, 9)) for r in therapy_persistence(spark, root).collect()}
    # The therapy of two days with A is still open at the last fill.
    assert found == {("A", 1): (4, 1, 0.75), ("A", 5): (2, 1, 0.375), ("A", 10): (1, 1, 0.0), ("B", 10): (3, 2, round(1 / 3, 9)), ("B", 20): (1, 1, 0.0)}


def test_no_fills(spark, tmp_path):
    root = tables(spark, tmp_path, [("p", "a", "1", None, 1)])
    for job in (therapy_episodes, therapy_persistence, treatment_pathways):
        assert job(spark, root).collect() == []
