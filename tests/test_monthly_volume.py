"""Monthly claim volume on hand-made rows."""

import datetime as dt

from lantern.streaming.claims_stream import monthly_volume


def test_monthly_volume_counts_null_and_repeated_ids(spark):
    may, june = dt.date(2023, 5, 1), dt.date(2023, 6, 1)
    rows = [(may, "f", "c1", "p1", 2), (may, "f", "c1", "p2", 1), (may, "f", None, "p2", 4), (may, None, "c1", None, 1), (june, "f", None, None, 3)]
    seen = spark.createDataFrame(rows, "service_month date, feed string, claim_id string, patient_id string, lines bigint")
    found = {(r.service_month, r.feed): (r.lines, r.claims, r.patients) for r in monthly_volume(seen).collect()}
    assert found == {(may, "f"): (7, 1, 2), (may, None): (1, 1, 0), (june, "f"): (3, 0, 0)}
