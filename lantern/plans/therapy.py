"""How long patients stay on an obesity brand, and in which order they take brands up.

Pharmacy fills become continuous treatment episodes. A fill covers its days of
supply; an episode goes on as long as no more than 30 days in a row are uncovered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.operators.joins import broadcast_if_small
from lantern.sources.tables import Tables

ALLOWED_GAP_DAYS = 30
DRUG_LIST = "obesity_drugs"


def brand_fills(claims: DataFrame, code_master: DataFrame) -> DataFrame:
    """``(patient_id, brand, claim_id, service_date, end_date)``: dated claims of at least one day of supply, once per brand of their code."""
    brands = (
        code_master.where((F.col("list_name") == DRUG_LIST) & F.col("brand").isNotNull() & F.col("code").isNotNull())
        .select("code", "brand")
        .distinct()
    )
    dispensed = claims.where((F.col("days_supply") >= 1) & F.col("service_date").isNotNull() & F.col("code").isNotNull())
    # A supply beyond the range of dates ends with the last of them.
    end = F.date_add("service_date", (F.least("days_supply", F.lit(1_000_000)) - 1).cast("int"))
    return dispensed.join(broadcast_if_small(brands), "code").select("patient_id", "brand", "claim_id", "service_date", end.alias("end_date"))


def merge_intervals(rows: DataFrame, keys: list[str], start: str, end: str, allowed_gap: int = 0) -> DataFrame:
    """Rows of ``keys``, ``start`` and ``end`` with the interval that each belongs to once gaps are bridged.

    Intervals of days, both ends included, belong together while at most ``allowed_gap`` uncovered days lie
    between them. Intervals with the same start are merged first, so a group holds no more rows than there
    are days, however many rows it had. Adds ``merged_start`` and ``new_days``, the days that no earlier
    interval of the group covers.
    """
    days = rows.groupBy(*keys, start).agg(F.max(end).alias(end))
    in_order = Window.partitionBy(*keys).orderBy(start)
    covered = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.col("covered").isNull() | (F.datediff(start, "covered") > allowed_gap + 1)
    return (
        days.withColumn("covered", covered)
        .withColumn("merged_start", F.last(F.when(opens, F.col(start)), ignorenulls=True).over(in_order))
        .withColumn("new_days", F.greatest(F.lit(0), F.datediff(end, F.greatest(F.col(start), F.date_add("covered", 1))) + 1))
        .drop("covered")
    )


def episodes(days: DataFrame) -> DataFrame:
    """One row per episode from the output of :func:`merge_intervals` over fills."""
    return days.groupBy("patient_id", "brand", F.col("merged_start").alias("start_date")).agg(
        F.max("end_date").alias("end_date"), F.sum("new_days").alias("covered_days")
    )


def _fill_days(fills: DataFrame) -> DataFrame:
    return merge_intervals(fills, ["patient_id", "brand"], "service_date", "end_date", ALLOWED_GAP_DAYS)


def therapy_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Continuous treatment of each patient with each obesity brand: first and last day, days covered and claims filled."""
    t = Tables(spark, root)
    fills = brand_fills(t.claims, t.code_master)
    days = _fill_days(fills)
    # Claims are counted by their day's episode. The join key includes the day, so a patient with very many claims is spread out.
    claims = (
        fills.select("patient_id", "brand", "service_date", "claim_id")
        .distinct()
        .join(days.select("patient_id", "brand", "service_date", F.col("merged_start").alias("start_date")), ["patient_id", "brand", "service_date"])
        .groupBy("patient_id", "brand", "start_date")
        .agg(F.countDistinct("claim_id").alias("fills"))
    )
    return episodes(days).join(claims, ["patient_id", "brand", "start_date"]).select(
        "patient_id", "brand", "start_date", "end_date", "covered_days", "fills"
    )


def therapy_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier estimate per brand: the share of patients whose first therapy lasts longer than a number of days.

    A therapy that ended within the allowed gap before the latest fill may still go on. It counts among
    those at risk for as long as it was seen, but not as ended.
    """
    t = Tables(spark, root)
    fills = brand_fills(t.claims, t.code_master)
    latest = fills.agg(F.max("service_date")).first()[0]
    first = F.min_by(F.struct("start_date", "end_date"), "start_date").alias("e")
    lasted = episodes(_fill_days(fills)).groupBy("patient_id", "brand").agg(first).select(
        "brand",
        (F.datediff("e.end_date", "e.start_date") + 1).cast("bigint").alias("days"),
        (F.datediff(F.lit(latest).cast("date"), "e.end_date") > ALLOWED_GAP_DAYS).alias("over"),
    )
    # From here on there is one row per brand and length.
    lengths = lasted.groupBy("brand", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("over").alias("ended"))
    longer = Window.partitionBy("brand").orderBy(F.desc("days"))
    so_far = Window.partitionBy("brand").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lengths.withColumn("at_risk", F.sum("n").over(longer))
        .where("ended > 0")
        .withColumn("persistence", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
        .select("brand", "days", "at_risk", "ended", "persistence")
    )


def treatment_pathways(spark: SparkSession, root: str) -> DataFrame:
    """How many patients took up the obesity brands in which order; ``A > B+C`` means A first, then B and C on one day."""
    t = Tables(spark, root)
    # The first fill of a brand opens its first episode.
    taken_up = brand_fills(t.claims, t.code_master).groupBy("patient_id", "brand").agg(F.min("service_date").alias("day"))
    per_day = taken_up.groupBy("patient_id", "day").agg(F.array_join(F.array_sort(F.collect_list("brand")), "+").alias("brands"))
    steps = F.array_sort(F.collect_list(F.struct("day", "brands")))
    pathways = per_day.groupBy("patient_id").agg(F.array_join(F.transform(steps, lambda s: s["brands"]), " > ").alias("pathway"))
    return pathways.groupBy("pathway").agg(F.count(F.lit(1)).alias("patients"))
