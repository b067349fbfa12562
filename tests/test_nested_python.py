"""nested_catalog against a plain-Python version of its rules over the sample tables."""

import ast
import datetime as dt
import math
import os
import re

import duckdb
import pytest

from lantern.plans import catalog_jobs


def _literal(text):
    if text is None:
        return None
    try:
        v = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return None
    return v if isinstance(v, list) else None


def _joined(names, empty):
    if any(n is None for n in names):
        return None
    return " ".join(names) if names else empty


def _expected(root):
    con = duckdb.connect()
    meta = con.execute(f"SELECT * FROM read_parquet('{root}/film_metadata.parquet')").fetchall()
    mcols = [d[0] for d in con.description]
    creds = con.execute(f"SELECT * FROM read_parquet('{root}/film_credits.parquet')").fetchall()
    ccols = [d[0] for d in con.description]
    by_id = {}
    for c in creds:
        c = dict(zip(ccols, c))
        by_id.setdefault(c["id"], []).append(c)
    out = set()
    for m in meta:
        m = dict(zip(mcols, m))
        if m["original_language"] != "en":
            continue
        rd = m["release_date"]
        if rd is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", rd):
            continue
        try:
            released = dt.date.fromisoformat(rd)
        except ValueError:
            continue
        rt = m["runtime"]
        if released.year <= 1970 or rt is None or math.isnan(rt) or rt < 84:
            continue
        countries = _literal(m["production_countries"])
        if countries is None or sum(1 for c in countries if c.get("name") == "United States of America") != 1:
            continue
        if m["title"] is None or not re.fullmatch(r"[0-9]+", m["id"]):
            continue
        genres = _literal(m["genres"])
        for c in by_id.get(int(m["id"]), []):
            cast, crew = _literal(c["cast"]), _literal(c["crew"])
            if genres is None or cast is None or crew is None:
                continue
            director = _joined([w.get("name") for w in crew if w.get("job") == "Director"], " ")
            actors = [cast[k].get("name") if len(cast) > k else " " for k in range(3)]
            names = ["Sci-Fi" if g.get("name") == "Science Fiction" else g.get("name") for g in genres]
            genre = _joined([n for n in names if n != "TV Movie"], " ")
            row = [m["title"], director, *actors, genre]
            if any(v is None for v in row):
                continue
            out.add((m["source_row"], c["source_row"], *[v.lower() for v in row], released.year))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_catalog_matches_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such sample folder")
    got = {tuple(r) for r in catalog_jobs.nested_catalog(spark, root).collect()}
    assert got == _expected(root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consolidate_matches_python_precedence(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such sample folder")
    cols = ["movie_title", "director_name", "actor_1_name", "actor_2_name", "actor_3_name", "genres", "title_year"]
    sources = [
        ("nested", catalog_jobs.nested_catalog(spark, root), ["meta_row", "credit_row"]),
        ("flat", catalog_jobs.flat_catalog(spark, root), ["source_row"]),
        ("page", catalog_jobs.page_catalog(spark, root), ["page_id", "table_idx", "row_idx"]),
    ]
    best = {}
    for rank, (name, df, order) in enumerate(sources):
        for r in df.collect():
            values = [r[c] for c in cols]
            if any(v is None for v in values):
                continue
            key = (rank, tuple(-r[o] for o in order))
            title = r["movie_title"]
            if title not in best or key < best[title][0]:
                best[title] = (key, (*values, name))
    want = {v for _, v in best.values()}
    got = {tuple(r) for r in catalog_jobs.consolidate_catalog(spark, root).select(*cols, "source").collect()}
    assert got == want


def _first_hit_genres(con, root):
    rows = con.execute(
        f"SELECT query, hit_rank, film_id, body FROM read_parquet('{root}/film_lookups.parquet')"
    ).fetchall()
    best = {}
    for q, rank, film, body in rows:
        key = (rank, film, body is None, body or "")
        if q not in best or key < best[q][0]:
            best[q] = (key, body)
    out = {}
    import json

    for q, (_, body) in best.items():
        recs = json.loads(body).get("genres") if body else None
        if not recs:
            out[q] = None
            continue
        names = ["Sci-Fi" if g.get("name") == "Science Fiction" else g.get("name") for g in recs]
        out[q] = _joined([n for n in names if n != "TV Movie"], "")
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_catalog_matches_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip("no such sample folder")
    con = duckdb.connect()
    years = dict(con.execute(f"SELECT page_id, year FROM read_parquet('{root}/film_pages.parquet')").fetchall())
    genres = _first_hit_genres(con, root)
    want = set()
    for r in catalog_jobs.extract_page_tables(spark, root).collect():
        cells = r.cells
        if "Title" not in cells or "Cast and crew" not in cells:
            continue
        title, c = cells["Title"], cells["Cast and crew"]
        if c is None:
            director, actors = None, [None, None, None]
        else:
            director = c.split(" (director", 1)[0]
            tail = c.rsplit("screenplay); ", 1)[-1]
            pieces = tail.split(", ")
            actors = [pieces[k] if len(pieces) > k else " " for k in range(3)]
        g = genres.get(title)
        low = [None if v is None else v.lower() for v in (title, director, *actors, g)]
        want.add((r.page_id, r.table_idx, r.row_idx, *low, years[r.page_id]))
    got = {tuple(x) for x in catalog_jobs.page_catalog(spark, root).collect()}
    assert got == want


def test_actor_components_match_union_find(spark, data_dir):
    from lantern.plans.linkage import actor_collaboration_components

    root = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    rows = con.execute(f"SELECT id, \"cast\" FROM read_parquet('{root}/film_credits.parquet')").fetchall()
    parent, films = {}, {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for film_id, text in rows:
        cast = _literal(text)
        if cast is None:
            continue
        ids = [m.get("id") for m in cast if m.get("id") is not None]
        for a in ids:
            parent.setdefault(a, a)
            films.setdefault(a, set()).add(film_id)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    want = {a: (min(g), len(g), len(films[a])) for g in groups.values() for a in g}
    got = {r.actor_id: (r.component_id, r.component_size, r.films) for r in actor_collaboration_components(spark, root).collect()}
    assert got == want


def test_similar_films_match_exhaustive_top_ten(spark, data_dir):
    from lantern.plans import recommend
    from lantern.plans.catalog import build_catalog

    root = os.path.join(data_dir, "sf0.01")
    c = build_catalog(spark, root)
    items = {r[0]: set(r[1]) for r in c.select("movie_title", recommend.film_tokens(c)).collect()}
    want = set()
    for a, ta in items.items():
        scored = sorted(
            (-len(ta & tb) / math.sqrt(len(ta) * len(tb)), b) for b, tb in items.items() if b != a and ta & tb
        )
        want |= {(a, i + 1, b, round(-s, 9)) for i, (s, b) in enumerate(scored[:10])}
    got = {(r.seed_title, r.rank, r.neighbor_title, round(r.score, 9)) for r in recommend.similar_films(spark, root).collect()}
    assert got == want
