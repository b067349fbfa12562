"""Properties: results do not depend on partitioning; keep-last is idempotent and unique per key."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lantern.operators.positions import add_row_index
from lantern.operators.ranking import dominant, keep_last

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 50), st.sampled_from(["x", "y", None])),
    min_size=1,
    max_size=80,
)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows, st.integers(1, 7))
def test_keep_last_idempotent_and_unique(spark, data, parts):
    df = spark.createDataFrame([(k, i, o, v) for i, (k, o, v) in enumerate(data)], "k string, i int, o int, v string")
    once = keep_last(df.repartition(parts), ["k"], ["o", "i"])
    twice = keep_last(once, ["k"], ["o", "i"])
    a, b = sorted(once.collect(), key=repr), sorted(twice.collect(), key=repr)
    assert a == b
    assert len({r.k for r in a}) == len(a)


@SETTINGS
@given(rows, st.integers(1, 7))
def test_dominant_ignores_partitioning(spark, data, parts):
    df = spark.createDataFrame([(k, v, str(o)) for k, o, v in data], "k string, v string, c string")
    base = sorted(dominant(df, ["k"], ["v"], "c").collect(), key=repr)
    again = sorted(dominant(df.repartition(parts, "c"), ["k"], ["v"], "c").collect(), key=repr)
    assert base == again


@SETTINGS
@given(st.lists(st.integers(-1000, 1000), min_size=1, max_size=200, unique=True), st.integers(1, 9))
def test_row_index_ignores_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = sorted((r.v, r.pos) for r in add_row_index(df, [F.col("v")], partitions=parts).collect())
    assert got == [(v, i) for i, v in enumerate(sorted(values))]
