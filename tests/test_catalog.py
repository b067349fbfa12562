"""Catalog consolidation, CSV round trip and rerun laws."""

import os

from pyspark.sql import functions as F

from lantern.plans import catalog_jobs
from lantern.plans.catalog import consolidate
from lantern.streaming import claims_stream


def test_consolidate_precedence(spark):
    # Rows are made up for the test.
    cols = "movie_title string, director_name string, actor_1_name string, actor_2_name string, " \
        "actor_3_name string, genres string, title_year int, source string, row_ref string, k1 bigint, k2 bigint, k3 bigint"
    rows = [
        ("t", "d", "a", "b", "c", "g", 2000, "page", "p", 9, 9, 9),
        ("t", "d", "a", "b", "c", "g", 2001, "flat", "f1", 5, 0, 0),
        ("t", "d", "a", "b", "c", "g", 2002, "nested", "n1", 1, 1, 0),
        ("t", "d", "a", "b", "c", "g", 2003, "nested", "n2", 1, 2, 0),
        ("u", "d", "a", "b", "c", None, 2004, "nested", "n3", 3, 0, 0),
        ("u", "d", "a", " ", "unknown", "g", 2005, "flat", "f2", 1, 0, 0),
    ]
    got = {r.movie_title: (r.title_year, r.source) for r in consolidate(spark.createDataFrame(rows, cols)).collect()}
    assert got == {"t": (2003, "nested"), "u": (2005, "flat")}


def test_csv_export_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    back = catalog_jobs.catalog_csv_export(spark, root)
    indexed = catalog_jobs.catalog_row_index(spark, root)
    catalog = catalog_jobs.consolidate_catalog(spark, root)
    expect = catalog.join(indexed.select("movie_title", F.col("pos").alias("idx")), "movie_title")
    cols = ["idx", "movie_title", "director_name", "actor_1_name", "actor_2_name", "actor_3_name", "genres", "title_year"]
    assert sorted(back.select(*cols).collect()) == sorted(expect.select(*cols).collect())
    positions = sorted(r.pos for r in indexed.collect())
    assert positions == list(range(len(positions)))


def test_consolidate_rerun_is_stable(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    first = sorted(catalog_jobs.consolidate_catalog(spark, root).collect())
    second = sorted(catalog_jobs.consolidate_catalog(spark, root).collect())
    assert first == second


def test_streaming_rerun_adds_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    first = claims_stream.claims_ingest(spark, root).count()
    again = claims_stream.claims_ingest(spark, root).count()
    assert first == again > 0


def test_entity_clusters_match_pairwise_rules(spark, data_dir):
    from lantern.plans.catalog import catalog_candidates
    from lantern.plans.linkage import catalog_entity_clusters
    from lantern.sources.tables import Tables

    root = os.path.join(data_dir, "sf0.01")
    rows = catalog_candidates(Tables(spark, root)).select(
        "row_ref", "movie_title", "director_name", "actor_1_name", "title_year"
    ).collect()
    parent = {r.row_ref: r.row_ref for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def usable(v):
        return v is not None and v not in (" ", "unknown")

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a.title_year is None or a.title_year != b.title_year:
                continue
            same_title = a.movie_title is not None and a.movie_title == b.movie_title
            same_people = (
                usable(a.director_name) and usable(a.actor_1_name)
                and a.director_name == b.director_name and a.actor_1_name == b.actor_1_name
            )
            if same_title or same_people:
                ra, rb = find(a.row_ref), find(b.row_ref)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for ref in parent:
        members.setdefault(find(ref), []).append(ref)
    want = {ref: (min(ms), len(ms)) for ms in members.values() for ref in ms}
    got = {r.row_ref: (r.cluster_id, r.cluster_size) for r in catalog_entity_clusters(spark, root).collect()}
    assert got == want
