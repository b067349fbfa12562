"""Aggregations over many distinct ids run in partitions of bounded size."""

import pytest
from pyspark.sql import functions as F

from lantern.operators import parts
from lantern.operators.parts import in_parts
from lantern.plans.funnel import attribute_plans, dominant_plans
from lantern.streaming.claims_stream import new_claims


@pytest.fixture
def claims(spark, tmp_path):
    rows = spark.range(20_000).selectExpr(
        "concat('p', id % 5000) patient_id", "concat('c', id) claim_id", "if(id % 3 = 0, null, 'A') plan_id", "'rx_obesity' feed", "date'2023-05-06' service_date"
    )
    rows.coalesce(1).write.parquet(f"{tmp_path}/claims")
    return spark.read.parquet(f"{tmp_path}/claims")


def test_parts_follow_the_size_of_the_table(claims, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 1000)
    dealt = in_parts(claims, "claim_id")
    assert dealt.rdd.getNumPartitions() > 40
    assert dealt.exceptAll(claims).isEmpty() and dealt.count() == 20_000


def test_plans_are_counted_in_parts_not_in_file_splits(spark, claims, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 1000)
    plans = spark.createDataFrame([("A", "obesity", "CASH")], "plan_id string, plan_table string, payment_method string")
    found = dominant_plans(claims, plans)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 5000


def test_counting_plans_moves_claims_once(spark, claims, tmp_path):
    spark.createDataFrame([("A", "obesity", "CASH")], "plan_id string, plan_table string, payment_method string").write.parquet(f"{tmp_path}/plans")
    plan = dominant_plans(claims, spark.read.parquet(f"{tmp_path}/plans"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_attribution_moves_claims_once_and_in_parts(spark, claims, tmp_path, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 1000)
    spark.createDataFrame([("A", "obesity", "CASH")], "plan_id string, plan_table string, payment_method string").write.parquet(f"{tmp_path}/plans")
    profile = spark.createDataFrame([("p2", None, "B", None)], "patient_id string, frequent_plan_y0 string, frequent_plan_y1 string, frequent_plan_y2 string")
    base = spark.createDataFrame([("p1",), ("p2",), ("none",)], "patient_id string")
    found = attribute_plans(base, profile, spark.read.parquet(f"{tmp_path}/plans"), claims)
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    steps = found._jdf.queryExecution().explainString(formatted).split("\n\n")
    moves = [s for s in steps if ") Exchange\n" in s and "claim_id#" in s]
    assert len(moves) == 1 and "REPARTITION_BY_NUM" in moves[0]
    rows = {r.patient_id: (r.guessed_plan, r.final_plan, r.final_method) for r in found.collect()}
    assert rows == {"p1": ("A", "A", "CASH"), "p2": ("A", "B", "CASH"), "none": (None, None, None)}


def test_new_claims_are_compared_in_parts(spark, claims, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 1000)
    dated = claims.withColumn("service_month", F.trunc("service_date", "month"))
    fresh = dated.unionByName(dated)
    found = new_claims(fresh, dated.where("patient_id < 'p3'"))
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert found.exceptAll(dated.where("patient_id >= 'p3'")).isEmpty() and found.count() == dated.where("patient_id >= 'p3'").count()
    assert new_claims(fresh, None).count() == 20_000
