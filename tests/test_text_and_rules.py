"""Edge cases of the column expressions, on small frames built here."""

import ast

import pytest
from pyspark.sql import functions as F

from lantern.functions.literals import CAST_MEMBER, GENRE, decode_records
from lantern.functions.text import credit_actor, credit_director, strip_trailing_space
from lantern.plans import funnel
from lantern.plans.catalog import lookup_genres


def test_credit_text(spark):
    # Credit strings are made up for the test.
    rows = [
        ("Ana Roy (director); Bo Li (screenplay); Cy, Di, Ed, Flo", "Ana Roy", ["Cy", "Di", "Ed"]),
        ("Ana Roy (director/screenplay); Cy", "Ana Roy", ["Cy", " ", " "]),
        ("Ana Roy, Bo Li (directors); Cy, Di", "Ana Roy, Bo Li", ["Ana Roy", "Bo Li (directors); Cy", "Di"]),
        ("Cy, Di", "Cy, Di", ["Cy", "Di", " "]),
        (None, None, [None, None, None]),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "c string")
    got = df.select(
        credit_director(F.col("c")).alias("d"), *[credit_actor(F.col("c"), k).alias(f"a{k}") for k in (1, 2, 3)]
    ).collect()
    for (_, director, actors), g in zip(rows, got):
        assert g["d"] == director
        assert [g["a1"], g["a2"], g["a3"]] == actors


def test_trailing_space_and_nbsp(spark):
    df = spark.createDataFrame([("Alpha ",), ("Alpha",), ("Al pha  ",)], "t string")
    got = [r[0] for r in df.select(strip_trailing_space(F.col("t"))).collect()]
    assert got == ["Alpha", "Alpha", "Al pha"]


@pytest.mark.parametrize(
    "description,expected",
    [
        ("Type 2 diabetes mellitus with foot ulcer", "TYPE 2"),
        ("Diabetes type 2", "OTHERS"),
        ("Diabetes, unspecified type", "OTHERS"),
        ("diabetes TYPE1 juvenile", "TYPE 1"),
        ("Diabetes TYPE|| note", "TYPE 2"),
        (None, "OTHERS"),
    ],
)
def test_diabetes_type(spark, description, expected):
    df = spark.createDataFrame([(description,)], "description string")
    assert df.select(funnel.diabetes_type(F.col("description"))).first()[0] == expected


def test_age_band_edges(spark):
    df = spark.createDataFrame([(a,) for a in (12, 13, 65, 66, -1, None, 0, 17, 18)], "age bigint")
    got = [r[0] for r in df.select(funnel.age_band(F.col("age"))).collect()]
    assert got == ["0-12", "13-17", "56-65", "65+", "-", "-", "0-12", "13-17", "18-25"]


def test_literal_decoding_matches_python(spark):
    # Literal texts are made up for the test, including a truncated one.
    texts = [
        "[{'id': 1, 'name': 'None of Us'}]",
        "[{'id': 2, 'name': \"O'Neil\"}]",
        "[{'id': 3, 'name': 'Caf\\xa0Bar'}]",
        "[{'id': 4, 'name': None}]",
        "[]",
        "[{'id': 5, 'name': 'Trunc",
        None,
        "{'id': 6, 'name': 'not a list'}",
        "[{'id': 7, 'name': 'back\\\\slash'}, {'id': 8, 'name': 'It\\'s'}]",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decode_records(F.col("t"), GENRE)).collect()]
    for text, g in zip(texts, got):
        try:
            want = ast.literal_eval(text) if text is not None else None
            if not isinstance(want, list):
                want = None
        except (SyntaxError, ValueError):
            want = None
        have = None if g is None else [{"id": e["id"], "name": e["name"]} for e in g]
        assert have == want, text


def test_cast_order_field(spark):
    text = "[{'cast_id': 1, 'character': None, 'gender': 2, 'id': 9, 'name': 'A', 'order': 0}]"
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(decode_records(F.col("t"), CAST_MEMBER).alias("c")).first()["c"][0]
    assert (r["id"], r["name"], r["character"], r["order"]) == (9, "A", None, 0)


def test_lookup_genres(spark):
    bodies = [
        '{"genres": [{"id": 1, "name": "Science Fiction"}, {"id": 2, "name": "TV Movie"}, {"id": 3, "name": "Drama"}]}',
        '{"genres": [{"id": 2, "name": "TV Movie"}]}',
        '{"genres": []}',
        None,
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = [r[0] for r in df.select(lookup_genres(F.col("b"))).collect()]
    assert got == ["Sci-Fi Drama", "", None, None]
