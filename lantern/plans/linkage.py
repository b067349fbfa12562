"""Record linkage: identity clusters of patients, actor collaboration groups and catalog entity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.functions.literals import CAST_MEMBER, decode_records, with_columns_once
from lantern.functions.text import BLANK, UNKNOWN
from lantern.operators.components import connected_components, star_edges
from lantern.plans.catalog import catalog_candidates
from lantern.sources.tables import Tables


def patient_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Patients linked through shared person ids, transitively."""
    claims = Tables(spark, root).claims
    pairs = claims.select("patient_id", "person_id").distinct()
    nodes = pairs.select(F.col("patient_id").alias("node")).distinct()
    edges = star_edges(pairs, "patient_id", ["person_id"])
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("patients"))
    persons = (
        pairs.where(F.col("person_id").isNotNull())
        .join(comp, pairs.patient_id == comp.node)
        .select("component", "person_id")
        .distinct()
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("persons"))
    )
    return (
        comp.join(sizes, "component")
        .join(persons, "component", "left")
        .select(
            F.col("node").alias("patient_id"),
            F.col("component").alias("cluster_id"),
            "patients",
            F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"),
        )
    )


def actor_collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    """Actors linked by appearing in the same credits row."""
    credits = Tables(spark, root).film_credits
    cast = with_columns_once(
        credits.select("source_row", F.col("id").alias("film_id"), "cast"),
        {"c": decode_records(F.col("cast"), CAST_MEMBER)},
    ).where(F.col("c").isNotNull())
    appearances = cast.select(
        "source_row", "film_id", F.explode(F.transform("c", lambda m: m["id"])).alias("actor_id")
    ).where(F.col("actor_id").isNotNull())
    nodes = appearances.select(F.col("actor_id").alias("node")).distinct()
    edges = star_edges(appearances, "actor_id", ["source_row"])
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    films = appearances.groupBy("actor_id").agg(F.countDistinct("film_id").alias("films"))
    return (
        comp.join(sizes, "component")
        .join(films, comp.node == films.actor_id)
        .select("actor_id", F.col("component").alias("component_id"), "component_size", "films")
    )


def catalog_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Source rows describing the same film: same year and same title, or same director and lead actor."""
    rows = catalog_candidates(Tables(spark, root)).select(
        "row_ref", "movie_title", "director_name", "actor_1_name", "title_year"
    )
    usable = ~F.col("director_name").isin(BLANK, UNKNOWN) & ~F.col("actor_1_name").isin(BLANK, UNKNOWN)
    by_title = star_edges(rows, "row_ref", ["title_year", "movie_title"])
    by_people = star_edges(rows.where(usable), "row_ref", ["title_year", "director_name", "actor_1_name"])
    nodes = rows.select(F.col("row_ref").alias("node"))
    comp = connected_components(nodes, by_title.unionByName(by_people))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("row_ref"), F.col("component").alias("cluster_id"), "cluster_size"
    )
