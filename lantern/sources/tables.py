"""Typed readers for the raw input tables.

Every table is read with an explicit schema, so a changed or drifting file fails
loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "flat_films": _schema(
        ("source_row", L), ("movie_title", S), ("director_name", S), ("actor_1_name", S),
        ("actor_2_name", S), ("actor_3_name", S), ("country", S), ("genres", S),
        ("title_year", D), ("duration", D), ("language", S), ("imdb_score", D),
        ("num_voted_users", L),
    ),
    "film_metadata": _schema(
        ("source_row", L), ("id", S), ("title", S), ("original_language", S),
        ("release_date", S), ("runtime", D), ("genres", S), ("production_countries", S),
        ("overview", S), ("vote_average", D),
    ),
    "film_credits": _schema(("source_row", L), ("id", L), ("cast", S), ("crew", S)),
    "film_pages": _schema(("page_id", L), ("year", I), ("html", S)),
    "film_lookups": _schema(
        ("query", S), ("hit_rank", I), ("film_id", L), ("fetched_at", TS), ("body", S),
    ),
    "film_listings": _schema(
        ("listing_id", L), ("title", S), ("release_year", I), ("directors", T.ArrayType(S)),
        ("cast", T.ArrayType(S)), ("genres", T.ArrayType(S)),
    ),
    "code_master": _schema(
        ("list_name", S), ("code", S), ("description", S), ("brand", S), ("drug_class", S),
        ("patient_type", S), ("is_branded", S),
    ),
    "claims": _schema(
        ("claim_id", S), ("claim_line", I), ("feed", S), ("patient_id", S), ("person_id", S),
        ("plan_id", S), ("code", S), ("service_date", DT), ("days_supply", L),
        ("quantity", D), ("loaded_at", TS),
    ),
    "patient_profile": _schema(
        ("patient_id", S), ("gender", S), ("age", L), ("frequent_plan_y0", S),
        ("frequent_plan_y1", S), ("frequent_plan_y2", S), ("recent_plan_y0", S),
        ("recent_plan_y1", S), ("recent_plan_y2", S), ("bmi_band", S),
    ),
    "plans": _schema(("plan_id", S), ("plan_table", S), ("payment_method", S), ("plan_desc", S)),
    "plan_crosswalk": _schema(
        ("plan_id", S), ("vendor_plan_desc", S), ("plan_name", S), ("org_name", S),
        ("relationship", S), ("formulary_status", S), ("channel", S),
    ),
    "opt_in_sheet": _schema(("final_plan_name", S), ("relation", S), ("final_opt_in", S)),
    "coverage_snapshots": _schema(
        ("plan_id", S), ("brand", S), ("status", S), ("lives", L), ("month", DT),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).claims`` reads claims once per access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
