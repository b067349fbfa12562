"""Joins with written tables go by their rows, not by the size of their files."""

from lantern.operators.components import _large_step, _small_step, star_edges
from lantern.operators.joins import broadcast_if_few


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_files_with_many_rows_are_not_broadcast(spark, tmp_path):
    spark.range(1000).selectExpr("id + 1 high", "id low", "id % 7 k").write.parquet(f"{tmp_path}/edges")
    edges = spark.read.parquet(f"{tmp_path}/edges")
    pairs = edges.select("high", "low")
    for df in (_large_step(pairs), _small_step(pairs), star_edges(edges, "high", ["k"])):
        assert "BroadcastHashJoin" not in plan(df)
    ids = edges.select("high")
    assert "BroadcastHashJoin" not in plan(edges.join(broadcast_if_few(ids, 999), "high"))
    assert "BroadcastHashJoin" in plan(edges.join(broadcast_if_few(ids, 1000), "high"))
