"""Operators checked against brute force on small frames built here."""

import math
import random

from pyspark.sql import functions as F

from lantern.operators.components import connected_components, star_edges
from lantern.operators.positions import add_row_index
from lantern.operators.ranking import dominant, keep_last
from lantern.operators.similarity import minhash_pairs, top_k_cosine
from lantern.sources.html_tables import extract_tables


def test_components_match_union_find(spark):
    rng = random.Random(7)
    members = [(f"n{rng.randrange(60):02d}", f"g{rng.randrange(25)}") for _ in range(80)]
    members += [("n99", None)]
    df = spark.createDataFrame(members, "node string, grp string")
    nodes = df.select(F.col("node")).distinct()
    comp = {r.node: r.component for r in connected_components(nodes, star_edges(df, "node", ["grp"])).collect()}
    parent = {n: n for n, _ in members}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    groups = {}
    for n, g in members:
        if g is not None:
            groups.setdefault(g, []).append(n)
    for ns in groups.values():
        for a, b in zip(ns, ns[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    clusters = {}
    for n in parent:
        clusters.setdefault(find(n), []).append(n)
    want = {n: min(ms) for ms in clusters.values() for n in ms}
    assert comp == want


def test_row_index_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k"))
    got = sorted((r.pos, r.k) for r in add_row_index(df, [F.col("k")]).collect())
    assert got == [(i, i) for i in range(1000)]


def test_keep_last_and_dominant(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z")], "k string, o int, v string")
    assert {(r.k, r.v) for r in keep_last(df, ["k"], ["o"]).collect()} == {("a", "y"), ("b", "z")}
    claims = spark.createDataFrame(
        [("p", "B", "1"), ("p", "A", "2"), ("p", "B", "3"), ("p", "A", "4"), ("p", "A", "4"), ("q", None, "5")],
        "pat string, plan string, claim string",
    )
    got = {(r.pat, r.plan, r.n) for r in dominant(claims, ["pat"], ["plan"], "claim").collect()}
    assert got == {("p", "A", 2), ("q", None, 1)}


def _brute_top_k(items, k):
    out = set()
    for a, ta in items.items():
        scored = []
        for b, tb in items.items():
            if a != b and ta & tb:
                scored.append((-len(ta & tb) / math.sqrt(len(ta) * len(tb)), b))
        for i, (s, b) in enumerate(sorted(scored)[:k]):
            out.add((a, i + 1, b, round(-s, 9)))
    return out


def test_top_k_cosine_exact_with_common_tokens(spark):
    rng = random.Random(3)
    vocab = [f"t{i}" for i in range(30)]
    items = {f"i{j:03d}": set(rng.sample(vocab[:6], 2) + rng.sample(vocab, 3)) for j in range(120)}
    df = spark.createDataFrame([(k, sorted(v)) for k, v in items.items()], "name string, toks array<string>")
    for limit in (3, 10, 1000):
        got = {(r.seed, r.rank, r.neighbor, round(r.score, 9)) for r in top_k_cosine(df, "name", "toks", 5, limit).collect()}
        assert got == _brute_top_k(items, 5)


def test_minhash_pairs_exact_scores(spark):
    rng = random.Random(5)
    base = [set(rng.sample(range(40), 6)) for _ in range(30)]
    items = {f"i{j:02d}": {f"t{x}" for x in s} for j, s in enumerate(base)}
    items["dup"] = set(items["i00"])
    df = spark.createDataFrame([(k, sorted(v)) for k, v in items.items()], "name string, toks array<string>")
    got = {(r.a, r.b): r.jaccard for r in minhash_pairs(df, "name", "toks", 0.4).collect()}
    for (a, b), j in got.items():
        assert a < b
        assert abs(j - len(items[a] & items[b]) / len(items[a] | items[b])) < 1e-12 and j >= 0.4
    assert ("dup", "i00") in got


def test_html_tables_spans_and_entities(spark):
    # Page markup is made up for the test.
    html = (
        "<table><tr><th colspan='2'>Opening</th><th>Title</th><th>Cast and crew</th></tr>"
        "<tr><td rowspan='2'>JAN</td><td>2</td><td>Tom &amp; Jerry</td><td> A (director); B </td></tr>"
        "<tr><td>9</td><td colspan='2'>TBA</td></tr>"
        "<tr><td>FEB</td><td>1</td><td>Short row</td></tr></table>"
        "<table><tr><th>Only</th></tr></table>"
    )
    pages = spark.createDataFrame([(1, html), (2, "<p>no table</p>")], "page_id bigint, html string")
    rows = sorted(extract_tables(pages).collect(), key=lambda r: (r.table_idx, r.row_idx))
    assert len(rows) == 3
    assert rows[2].cells == {"Opening": "FEB", "Opening.1": "1", "Title": "Short row"}
    assert rows[0].cells == {"Opening": "JAN", "Opening.1": "2", "Title": "Tom & Jerry", "Cast and crew": "A (director); B"}
    assert rows[1].cells == {"Opening": "JAN", "Opening.1": "9", "Title": "TBA", "Cast and crew": "TBA"}


def test_release_rows_keep_short_rows(spark):
    # Page markup is made up for the test.
    from lantern.plans.catalog import release_rows

    html = (
        "<table><tr><th>Title</th><th>Cast and crew</th></tr>"
        "<tr><td>Long</td><td>A (director); B</td></tr><tr><td>Short</td></tr></table>"
    )
    pages = spark.createDataFrame([(1, 2019, html)], "page_id bigint, year int, html string")
    titles = sorted(r.cells["Title"] for r in release_rows(pages).collect())
    assert titles == ["Long", "Short"]


def test_top_k_cosine_exact_with_many_ties(spark):
    rng = random.Random(11)
    shapes = [{"g:a", "g:b", "y:1"}, {"g:a", "y:1"}, {"g:b", "y:2", "a:x"}, {"g:a", "g:b", "y:2", "d:z"}]
    items = {}
    for j in range(90):
        toks = set(rng.choice(shapes))
        if j % 7 == 0:
            toks.add(f"a:rare{j % 3}")
        items[f"f{j:03d}"] = toks
    df = spark.createDataFrame([(k, sorted(v)) for k, v in items.items()], "name string, toks array<string>")
    for limit in (2, 5):
        got = {(r.seed, r.rank, r.neighbor, round(r.score, 9)) for r in top_k_cosine(df, "name", "toks", 4, limit).collect()}
        assert got == _brute_top_k(items, 4)


def test_components_of_a_long_chain_and_a_giant_star(spark):
    """A chain of 10,000 nodes and a hub with 10,000 spokes both fold into one component."""
    nodes = spark.range(20_001).select(F.col("id").alias("node"))
    mixed = F.expr("(node * 7919) % 10000")
    after = F.expr("((node + 1) * 7919) % 10000")
    chain = nodes.where("node < 9999").select(mixed.alias("src"), after.alias("dst"))
    star = nodes.where("node > 10000").select(F.lit(10_000).cast("bigint").alias("src"), F.col("node").alias("dst"))
    sizes = connected_components(nodes, chain.unionByName(star)).groupBy("component").count().collect()
    assert sorted((r[0], r[1]) for r in sizes) == [(0, 10_000), (10_000, 10_001)]
