"""Property: decoding the Python text of random records returns the records."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lantern.functions.literals import GENRE, decode_records

# Names mix quotes, backslashes, the words None/True/False, non-ASCII and control characters.
names = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("abcXYZ '\"\\NoneTrueFalse\u00a0\u00e9\n\t\x01{}[]:,")), max_size=12),
)
records = st.lists(st.fixed_dictionaries({"id": st.integers(-(2**40), 2**40), "name": names}), max_size=4)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, min_size=1, max_size=60))
def test_repr_round_trip(spark, batch):
    texts = [repr(r) for r in batch]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decode_records(F.col("t"), GENRE)).collect()]
    for want, have in zip(batch, got):
        assert have is not None
        assert [{"id": e["id"], "name": e["name"]} for e in have] == want


def test_only_python_literals_decode(spark):
    # Made-up texts at the edge between Python's notation and JSON's.
    texts = {
        r"[{'id': 1, 'name': 'a\U0001F600b'}]": "a\U0001F600b",
        r"[{'id': 1, 'name': 'a\vb\0'}]": "a\vb\0",
        r"[{'id': 1, 'name': 'a\qb'}]": "a\\qb",
        "[{'id': 1, 'name': 'x',},]": "x",
        "[{'id': 1, 'name': 'Self [voice], null'}]": "Self [voice], null",
        "[{'id': 1, 'name': null}]": None,
        "[{'id': 1, 'name': 'x'}] and [more]": None,
        "[{'id': 1, 'name': 'x'}] [{'id': 2, 'name': 'y'}]": None,
        "[{'id': true, 'name': 'x'}]": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.g for r in df.select("t", decode_records(F.col("t"), GENRE).alias("g")).collect()}
    for text, name in texts.items():
        assert (got[text] and [e["name"] for e in got[text]]) == (None if name is None else [name]), text
