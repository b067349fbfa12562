"""Film recommendations against an exhaustive ranking in plain Python."""

import math
import os
from collections import Counter, defaultdict

from lantern.operators.similarity import top_k_cosine
from lantern.plans.catalog import build_catalog
from lantern.plans.learn import (
    film_recommender, film_vectors, films_within, fit_idf, pair_cosine, rank_all, recommend_for, sharing_rare_tokens, telling_tokens, weighted_tokens,
)
from lantern.plans.recommend import film_tokens


def exhaustive(films: dict[str, set[str]], weight: dict[str, float], k: int) -> dict[str, list[tuple[str, float]]]:
    norm = {f: math.sqrt(sum(weight[t] ** 2 for t in toks)) for f, toks in films.items()}
    best = {}
    for f, toks in films.items():
        scores = [
            (round(sum(weight[t] ** 2 for t in toks & other) / (norm[f] * norm[g]), 9), g)
            for g, other in films.items() if g != f and toks & other and norm[f] * norm[g] > 0
        ]
        best[f] = [(g, s) for s, g in sorted(scores, key=lambda x: (-x[0], x[1]))[:k] if s > 0]
    return {f: found for f, found in best.items() if found}


def ranked(rows) -> dict[str, list[tuple[str, float]]]:
    found = defaultdict(list)
    for seed, _, neighbor, score in sorted(map(tuple, rows), key=lambda r: (r[0], r[1])):
        found[seed].append((neighbor, round(score, 9)))
    return dict(found)


def test_recommendations_equal_an_exhaustive_ranking(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    c = build_catalog(spark, root)
    films = {r[0]: set(r[1]) for r in c.select("movie_title", film_tokens(c)).collect()}
    count = Counter(t for toks in films.values() for t in toks)
    expected = exhaustive(films, {t: math.log((len(films) + 1) / (n + 1)) for t, n in count.items()}, 10)
    found = ranked(film_recommender(spark, root).collect())
    assert found == expected
    title = min(expected)
    assert ranked(recommend_for(spark, root, [title, "no such film"]).collect()) == {title: expected[title]}


def test_items_with_many_common_tokens(spark):
    films = {f"f{i:02}": {f"t{j}" for j in range(20) if i % 5 == 0 or (i * 7 + j) % 4 == 0} for i in range(30)}
    items = spark.createDataFrame([(f, sorted(toks)) for f, toks in films.items()], "name string, toks array<string>")
    found = ranked(top_k_cosine(items, "name", "toks", 4, rare_limit=2).collect())
    assert found == exhaustive(films, defaultdict(lambda: 1.0), 4)


def test_films_that_share_only_a_genre_are_not_compared_with_each_other(spark):
    films = {f"f{i:03}": {"g:drama", f"a:{i // 5}", f"d:{i // 5}", f"a:own{i}"} for i in range(400)}
    items = spark.createDataFrame([(f, sorted(toks)) for f, toks in films.items()], "movie_title string, tokens array<string>")
    weights = weighted_tokens(items, fit_idf(items))
    near = pair_cosine(film_vectors(weights), sharing_rare_tokens(weights).distinct())
    assert films_within(telling_tokens(weights, near, 3), weights).count() <= 400 * 4
    count = Counter(t for toks in films.values() for t in toks)
    assert ranked(rank_all(items, weights, 3).collect()) == exhaustive(films, {t: math.log(401 / (n + 1)) for t, n in count.items()}, 3)
