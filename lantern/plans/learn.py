"""Content models over the catalog: a TF-IDF recommender and a genre tagger.

Both models are tables computed with DataFrame aggregations, so fitting scales
with the catalog like any other job and the fitted model is a published table
that later runs can read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.functions.text import BLANK, UNKNOWN
from lantern.operators.joins import broadcast_if_small
from lantern.operators.similarity import choose_rare_limit, top_k_cosine
from lantern.plans.catalog import build_catalog, catalog_candidates
from lantern.plans.recommend import film_tokens
from lantern.session import ensure_checkpoint_dir, storage_root
from lantern.sources.scratch import Scratch
from lantern.sources.sinks import publish_table, read_published
from lantern.sources.tables import Tables

RECOMMENDATIONS = 10
# Naive Bayes smoothing and the share of labelled rows held out for evaluation.
SMOOTHING = 1.0
HOLDOUT_PERCENT = 20


# ---------------------------------------------------------------- recommender


def fit_idf(items: DataFrame) -> DataFrame:
    """``(tok, idf)`` with idf = ln((N + 1) / (df + 1)), the smoothed inverse document frequency."""
    n = items.count()
    df = items.select(F.explode(F.array_distinct("tokens")).alias("tok")).groupBy("tok").count()
    return df.select("tok", F.log((F.lit(n) + 1) / (F.col("count") + 1)).alias("idf"))


def weighted_tokens(items: DataFrame, idf: DataFrame) -> DataFrame:
    """``(item, tok, idf, norm)``: each film's distinct tokens with their weight and the length of the film's vector."""
    inc = items.select(F.col("movie_title").alias("item"), F.explode(F.array_distinct("tokens")).alias("tok")).join(idf, "tok")
    norms = inc.groupBy("item").agg(F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("norm"))
    return inc.join(norms.where(F.col("norm") > 0), "item").select("item", "tok", "idf", "norm")


def weighted_cosine(seeds: DataFrame, weights: DataFrame) -> DataFrame:
    """TF-IDF cosine of ``seeds`` with every film that shares a token."""
    a = seeds.select(F.col("item").alias("seed"), "tok", F.col("norm").alias("na"))
    b = weights.select(F.col("item").alias("neighbor"), "tok", "idf", F.col("norm").alias("nb"))
    both = b.join(broadcast_if_small(a), "tok").where(F.col("seed") != F.col("neighbor"))
    dot = F.sum(F.col("idf") * F.col("idf"))
    return both.groupBy("seed", "neighbor").agg((dot / (F.first("na") * F.first("nb"))).alias("score")).where(F.col("score") > 0)


def film_vectors(weights: DataFrame) -> DataFrame:
    """``(item, norm, toks, squares)``: one row per film, with its tokens in order and their squared weights."""
    terms = F.sort_array(F.collect_list(F.struct("tok", (F.col("idf") * F.col("idf")).alias("square")))).alias("terms")
    return weights.groupBy("item", "norm").agg(terms).select("item", "norm", F.col("terms.tok").alias("toks"), F.col("terms.square").alias("squares"))


def pair_cosine(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """TF-IDF cosine of the films in ``pairs``."""
    a = vectors.select(F.col("item").alias("seed"), F.col("norm").alias("na"), F.col("toks").alias("ta"), "squares")
    b = vectors.select(F.col("item").alias("neighbor"), F.col("norm").alias("nb"), F.col("toks").alias("tb"))
    square = lambda tok: F.element_at("squares", F.array_position("ta", tok).cast("int"))
    dot = F.aggregate(F.array_intersect("ta", "tb"), F.lit(0.0), lambda total, tok: total + square(tok))
    return pairs.join(a, "seed").join(b, "neighbor").select("seed", "neighbor", (dot / (F.col("na") * F.col("nb"))).alias("score")).where(F.col("score") > 0)


def sharing_rare_tokens(weights: DataFrame) -> DataFrame:
    """``(seed, neighbor)``: films that share a token so rare that all these pairs stay in proportion to the films."""
    held = weights.groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    rare = weights.join(held.where(F.col("df") <= choose_rare_limit(held)), "tok")
    pairs = rare.select("tok", F.col("item").alias("seed")).join(rare.select("tok", F.col("item").alias("neighbor")), "tok")
    return pairs.where(F.col("seed") != F.col("neighbor")).select("seed", "neighbor")


def telling_tokens(weights: DataFrame, scored: DataFrame, k: int) -> DataFrame:
    """``(seed, tok, idf, longest)``: through which tokens, and among films of which length, a seed's ``k`` best are found.

    ``scored`` holds some neighbours of each seed, so its k-th best score is a
    floor. If ``tok`` is the heaviest token that a film shares, the film shares
    at most the seed's tokens up to that weight. Their squares over both
    vectors' lengths bound the score, so the film's vector is no longer than
    ``longest``; null means that any length will do.
    """
    by_score = Window.partitionBy("seed").orderBy(F.col("score").desc())
    floors = scored.withColumn("r", F.row_number().over(by_score)).where(F.col("r") == k).select(F.col("seed").alias("item"), (F.col("score") - 1e-9).alias("floor"))
    lightest_first = Window.partitionBy("item").orderBy("idf", "tok").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = F.sum(F.col("idf") * F.col("idf")).over(lightest_first)
    return (
        weights.withColumn("shared", shared)
        .join(floors, "item", "left")
        .withColumn("longest", F.when(F.col("floor") > 0, F.col("shared") / (F.col("norm") * F.col("floor"))))
        .select(F.col("item").alias("seed"), "tok", "idf", "longest")
    )


def films_within(telling: DataFrame, weights: DataFrame) -> DataFrame:
    """``(seed, neighbor)``: films that share a telling token and are short enough for it."""
    # Films meet by token and whole length, so that those too long for a seed are never read for it.
    top = weights.agg(F.max("norm")).first()[0] or 0.0
    # A film is at least as long as each of its tokens.
    low, high = F.floor(F.col("idf") - 1e-9), F.floor(F.least(F.col("longest"), F.lit(top)))
    seeds = telling.where(low <= high).withColumn("length", F.explode(F.sequence(low, high)))
    films = weights.select(F.col("item").alias("neighbor"), "tok", F.floor("norm").alias("length"), "norm")
    near = F.col("longest").isNull() | (F.col("norm") <= F.col("longest"))
    return seeds.join(films, ["tok", "length"]).where(near & (F.col("seed") != F.col("neighbor"))).select("seed", "neighbor").distinct()


def best_neighbors(scored: DataFrame, k: int) -> DataFrame:
    # Sums of equal terms may differ in the last digits with their order; ties go by title.
    rank = F.row_number().over(Window.partitionBy("seed").orderBy(F.round("score", 12).desc(), F.col("neighbor").asc()))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("seed").alias("seed_title"), F.col("rank").cast("int"), F.col("neighbor").alias("neighbor_title"), "score"
    )


def _fitted(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The catalog's films with their tokens, and the weights of these tokens; the IDF table is published as the model."""
    scratch = Scratch(spark, "recommend")
    c = build_catalog(spark, root)
    items = scratch.keep(c.select("movie_title", film_tokens(c).alias("tokens")), "films")
    model_dir = f"{storage_root(spark, root)}/recommender_idf"
    publish_table(fit_idf(items), model_dir)
    return items, scratch.keep(weighted_tokens(items, read_published(spark, model_dir)), "weights")


def rank_all(items: DataFrame, weights: DataFrame, k: int = RECOMMENDATIONS) -> DataFrame:
    """The ``k`` films of highest TF-IDF cosine for each film, exactly.

    The best neighbours by plain token overlap and the films that share a rare
    token give each film a floor. Only films that can reach it through a shared
    token are scored after that.
    """
    vectors = Scratch(items.sparkSession, "recommend").keep(film_vectors(weights), "vectors")
    near = top_k_cosine(items, "movie_title", "tokens", k).select("seed", "neighbor").unionByName(sharing_rare_tokens(weights)).distinct()
    telling = telling_tokens(weights, pair_cosine(vectors, near), k)
    return best_neighbors(pair_cosine(vectors, films_within(telling, weights)), k)


def film_recommender(spark: SparkSession, root: str) -> DataFrame:
    """Ten recommendations per catalog film, ranked by TF-IDF cosine of their tokens."""
    return rank_all(*_fitted(spark, root))


def recommend_for(spark: SparkSession, root: str, titles: list[str], k: int = RECOMMENDATIONS) -> DataFrame:
    """Recommendations for the named films only; a title that the catalog lacks gives no row."""
    _, weights = _fitted(spark, root)
    return best_neighbors(weighted_cosine(weights.where(F.col("item").isin(titles)), weights), k)


# ---------------------------------------------------------------- genre tagger


def title_words(title: Column) -> Column:
    return F.transform(F.filter(F.split(title, r"[^\p{L}\p{N}']+", -1), lambda w: w != ""), lambda w: F.concat(F.lit("t:"), w))


def tagger_features(rows: DataFrame) -> Column:
    """Title words, actor names and the director as tagged tokens."""
    words = title_words(F.col("movie_title"))
    people = F.array(
        *[F.when(~F.col(c).isin(BLANK, UNKNOWN, ""), F.concat(F.lit("a:"), F.col(c))) for c in ("actor_1_name", "actor_2_name", "actor_3_name")],
        F.when(~F.col("director_name").isin(BLANK, UNKNOWN, ""), F.concat(F.lit("d:"), F.col("director_name"))),
    )
    return F.array_distinct(F.concat(words, F.array_compact(people)))


def genre_labels() -> Column:
    return F.array_distinct(F.filter(F.split(F.coalesce(F.col("genres"), F.lit("")), " ", -1), lambda w: w != ""))


def tagger_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = catalog_candidates(Tables(spark, root)).where(F.col("movie_title").isNotNull())
    return rows.select("row_ref", "movie_title", tagger_features(rows).alias("features"), genre_labels().alias("labels"))


def listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distributor listings with title words and every credited person as tagged tokens."""

    def people(column: str, tag: str) -> Column:
        named = F.filter(F.coalesce(F.col(column), F.array()), lambda p: F.trim(p) != "")
        return F.transform(named, lambda p: F.concat(F.lit(tag), F.lower(F.trim(p))))

    words = title_words(F.lower(F.coalesce(F.col("title"), F.lit(""))))
    labels = F.array_distinct(F.filter(F.coalesce(F.col("genres"), F.array()), lambda g: F.trim(g) != ""))
    return Tables(spark, root).film_listings.select(
        F.col("listing_id").alias("row_ref"),
        F.col("title").alias("movie_title"),
        F.array_distinct(F.concat(words, people("cast", "a:"), people("directors", "d:"))).alias("features"),
        labels.alias("labels"),
    )


def fit_genre_model(train: DataFrame) -> DataFrame:
    """Naive Bayes per genre over token presence, as a table.

    Rows ``(tok, genre, weight, base)``: for a token seen with the genre,
    ``weight`` is its log-likelihood ratio (with and without the genre,
    smoothed towards the token's background rate) minus the ratio it would
    have if never seen with the genre. Rows with a null ``genre`` carry, per
    token, the token part of the never-seen ratio; rows with a null ``tok``
    carry, per genre, the prior log-odds in ``weight`` and the genre part of
    the never-seen ratio in ``base``. Together they give every
    (film, genre) score without a film-by-genre grid.
    """
    n = train.count()
    a = SMOOTHING
    per_genre = train.select(F.explode("labels").alias("genre")).groupBy("genre").agg(F.count(F.lit(1)).alias("ng"))
    per_tok = train.select(F.explode("features").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("nt"))
    joint = (
        train.select(F.explode("features").alias("tok"), "labels")
        .select("tok", F.explode("labels").alias("genre"))
        .groupBy("tok", "genre")
        .agg(F.count(F.lit(1)).alias("ntg"))
    )
    # Smoothing towards each token's background rate p = nt / n.
    p = F.col("nt") / F.lit(n)
    seen = F.log((F.col("ntg") + a * p) / (F.col("nt") - F.col("ntg") + a * p))
    unseen = F.log((a * p) / (F.col("nt") + a * p))
    deltas = joint.join(per_tok, "tok").select(
        "tok", "genre", (seen - unseen).alias("weight"), F.lit(None).cast("double").alias("base")
    )
    # The never-seen ratio of a token reduces to log(a / (n + a)), the same for every token.
    tokens = per_tok.select(
        "tok", F.lit(None).cast("string").alias("genre"), F.lit(math.log(a / (n + a))).alias("weight"),
        F.lit(None).cast("double").alias("base"),
    )
    priors = per_genre.select(
        F.lit(None).cast("string").alias("tok"),
        "genre",
        F.log((F.col("ng") + a) / (F.lit(n) - F.col("ng") + a)).alias("weight"),
        (F.log(F.lit(n) - F.col("ng") + a) - F.log(F.col("ng") + a)).alias("base"),
    )
    return deltas.unionByName(tokens).unionByName(priors)


def score_genres(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``(row_ref, genre, score)`` log-odds for genres with evidence among the row's known tokens.

    score = prior + sum over known tokens of the never-seen ratio, corrected
    by the seen-with-genre deltas; unknown tokens carry no information.
    """
    toks = rows.select("row_ref", F.explode("features").alias("tok"))
    known = toks.join(model.where(F.col("genre").isNull()).select("tok", F.col("weight").alias("lt")), "tok")
    per_row = known.groupBy("row_ref").agg(F.count(F.lit(1)).alias("k"), F.sum("lt").alias("sum_lt"))
    deltas = model.where(F.col("tok").isNotNull() & F.col("genre").isNotNull()).select("tok", "genre", "weight")
    evidence = known.select("row_ref", "tok").join(deltas, "tok").groupBy("row_ref", "genre").agg(
        F.sum("weight").alias("evidence")
    )
    priors = model.where(F.col("tok").isNull()).select("genre", F.col("weight").alias("prior"), "base")
    return (
        evidence.join(broadcast_if_small(priors), "genre")
        .join(per_row, "row_ref")
        .select(
            "row_ref",
            "genre",
            (F.col("prior") + F.col("k") * F.col("base") + F.col("sum_lt") + F.col("evidence")).alias("score"),
        )
    )


def predict_genres(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Genres with positive log-odds, best first; at least the single best genre."""
    scored = score_genres(rows, model)
    w = Window.partitionBy("row_ref").orderBy(F.col("score").desc(), F.col("genre").asc())
    ranked = scored.withColumn("r", F.row_number().over(w)).where((F.col("r") == 1) | (F.col("score") > 0))
    return ranked.groupBy("row_ref").agg(
        F.array_sort(F.collect_list(F.struct(F.col("r"), F.col("genre")))).alias("g"),
        F.max("score").alias("confidence"),
    ).select(
        "row_ref",
        F.array_join(F.transform("g", lambda s: s["genre"]), " ").alias("predicted_genres"),
        F.col("g")[0]["genre"].alias("top_genre"),
        "confidence",
    )


def holdout_split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64("row_ref"), F.lit(100))
    return rows.where(bucket >= HOLDOUT_PERCENT), rows.where(bucket < HOLDOUT_PERCENT)


def tagger_accuracy(rows: DataFrame) -> dict[str, float]:
    """Held-out top-1 precision of the tagger and of always guessing the most common genre."""
    train, test = holdout_split(rows.where(F.size("labels") > 0))
    common = train.select(F.explode("labels").alias("g")).groupBy("g").count().orderBy(F.desc("count"), "g").first()["g"]
    found = test.join(predict_genres(test, fit_genre_model(train)), "row_ref", "left")
    right = F.array_contains("labels", F.coalesce("top_genre", F.lit(common)))
    tagger, baseline, n = found.agg(
        F.avg(right.cast("double")), F.avg(F.array_contains("labels", F.lit(common)).cast("double")), F.count(F.lit(1))
    ).first()
    return {"tagger": tagger, "baseline": baseline, "test_rows": n}


def tag_missing(rows: DataFrame, model_dir: str) -> DataFrame:
    """Genres of the rows without labels, from a model fit on the others and published in ``model_dir``.

    Without any labelled row there is nothing to learn from, and the predictions are null.
    """
    spark = rows.sparkSession
    publish_table(fit_genre_model(rows.where(F.size("labels") > 0)), model_dir)
    model = read_published(spark, model_dir)
    missing = rows.where(F.size("labels") == 0)
    found = missing.select("row_ref", "movie_title").join(predict_genres(missing, model), "row_ref", "left")
    usual = model.where(F.col("tok").isNull()).orderBy(F.desc("weight"), "genre").first()
    if usual is None:
        return found
    # Films without any known token get the most common genre.
    return found.fillna({"predicted_genres": usual["genre"], "top_genre": usual["genre"], "confidence": usual["weight"]})


def genre_tagger(spark: SparkSession, root: str) -> DataFrame:
    """Genres predicted for source rows that have none, from a model fit on rows that have them."""
    ensure_checkpoint_dir(spark)
    return tag_missing(tagger_rows(spark, root).checkpoint(), f"{storage_root(spark, root)}/genre_model")


def listing_genres(spark: SparkSession, root: str) -> DataFrame:
    """``(listing_id, title, predicted_genres, top_genre, confidence)`` for distributor listings without genres.

    The model learns from the listings that have genres, by title words, directors and the whole cast.
    """
    found = tag_missing(listing_rows(spark, root), f"{storage_root(spark, root)}/listing_genre_model")
    return found.withColumnsRenamed({"row_ref": "listing_id", "movie_title": "title"})
