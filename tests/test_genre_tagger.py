"""Every film without genres gets a prediction from the sources' own genre words."""

import os

from pyspark.sql import functions as F

from lantern.plans.learn import genre_tagger, listing_genres, listing_rows, tagger_accuracy, tagger_rows


def test_every_film_without_genres_gets_one(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = tagger_rows(spark, root).select("row_ref", "labels").collect()
    known = {g for r in rows for g in r["labels"]}
    found = genre_tagger(spark, root).select("row_ref", "top_genre", F.split("predicted_genres", " ").alias("all"), "confidence").collect()
    assert sorted(r["row_ref"] for r in found) == sorted(r["row_ref"] for r in rows if not r["labels"])
    assert all(r["top_genre"] == r["all"][0] and set(r["all"]) <= known and r["confidence"] is not None for r in found)


def test_listings_are_tagged_better_than_by_the_most_common_genre(spark, data_dir):
    rows = listing_rows(spark, os.path.join(data_dir, "sf0.01"))
    found = tagger_accuracy(rows)
    assert found["test_rows"] > 300 and found["tagger"] > 1.5 * found["baseline"], found


def test_listings_without_credits_or_title(spark, tmp_path):
    # Made-up listings: the cast alone tells the genre.
    rows = [(i, f"Film {i}", 2022, None, ["Ann Gray" if i % 3 else "Bo Hill"], ["Drama" if i % 3 else "Horror"]) for i in range(30)]
    rows += [(30, None, None, None, ["bo hill "], None), (31, "Film", 2023, [None, ""], ["Ann Gray", None], []), (32, None, None, None, None, None)]
    schema = "listing_id long, title string, release_year int, directors array<string>, cast array<string>, genres array<string>"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/film_listings.parquet")
    found = {r.listing_id: r.top_genre for r in listing_genres(spark, str(tmp_path)).collect()}
    assert found == {30: "Horror", 31: "Drama", 32: "Drama"}
