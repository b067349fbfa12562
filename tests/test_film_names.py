"""Recommendations and suggestions for film names as users type them."""

import math
import os
import random
from collections import Counter
from fractions import Fraction

from lantern.operators.edit_join import edit_join
from lantern.plans.catalog import rated_catalog
from lantern.plans.recommend import recommend_for_names


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_join_finds_every_pair(spark):
    rng = random.Random(2)
    titles = {"", "a", "é", "𝔸b", "abcabcabc" * 9} | {"".join(rng.choice("abé𝔸 ") for _ in range(rng.randrange(14))) for _ in range(300)}
    names = {"", "b", "xyz", "abcabcabc" * 9 + "a"} | {"".join(c for c in rng.choice(sorted(titles)) if rng.random() > 0.1) + rng.choice(["", "b", "é"]) for _ in range(150)}
    a, b = (spark.createDataFrame([(t,) for t in [*sorted(s), None]], "s string") for s in (names, titles))
    for edits in (0, 1, 2, 3):
        found = [tuple(r) for r in edit_join(a, b, edits).collect()]
        want = {(n, t, d) for n in names for t in titles if (d := distance(n, t)) <= edits}
        assert len(found) == len(want) and set(found) == want


def tokens(film) -> set[str]:
    people = {"a:" + film[c] for c in ("actor_1_name", "actor_2_name", "actor_3_name")} | {"d:" + film.director_name}
    rating = {f"r:{math.floor(film.rating)}"} if film.rating is not None and film.rating == film.rating else set()
    return {"g:" + w for w in film.genres.split(" ") if w} | {p for p in people if p[2:] not in (" ", "unknown")} | {f"y:{film.title_year}"} | rating


def test_recommendations_equal_an_exhaustive_ranking(spark, data_dir):
    catalog = rated_catalog(spark, os.path.join(data_dir, "sf0.01")).cache()
    films = {f.movie_title: tokens(f) for f in catalog.collect()}
    assert any(t.startswith("r:") for toks in films.values() for t in toks)
    asked = sorted(films)[::5]
    typed = [f"  {t.upper()}\t" if t.upper().lower() == t else t for t in asked] + [asked[0], "no such film", "", None]
    found = recommend_for_names(catalog, spark.createDataFrame([(t,) for t in typed], "query string")).collect()
    want = set()
    for seed in asked:
        shared = Counter({t: len(films[seed] & toks) for t, toks in films.items() if t != seed and films[seed] & toks})
        best = sorted(shared, key=lambda t: (-Fraction(shared[t] ** 2, len(films[t])), t))[:10]
        want |= {(seed, n, t, round(shared[t] / math.sqrt(len(films[seed]) * len(films[t])), 9)) for n, t in enumerate(best, 1)}
    assert {(*r[:3], round(r.score, 9)) for r in found} == want
