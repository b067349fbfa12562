"""The monthly funnel seen over time: who gained or lost eligibility, and what others lack.

Replaying the funnel once per month would scan all claims once per month. Here a
claim is read once and becomes the range of monthly runs in which it counts: from
the month it was loaded, while the run's two-year window holds its service date.
Ranges are kept as bits of a long, one per run, so that the ranges of a patient
merge by ``or`` before any shuffle and the eligibility rule is evaluated for
sixty runs at a time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.functions.dates import first_day, month_number, utc_date
from lantern.operators.joins import broadcast_if_small
from lantern.plans.funnel import (
    ANCHOR_FEED,
    BMI_HIGH,
    BMI_MID,
    BMI_UNSPECIFIED,
    FEATURE_COLUMNS,
    MISSING,
    PRIMARY_FLAGS,
    WINDOW_DAYS,
    apply_eligibility_rules,
    eligibility_funnel,
    patient_key,
    primary_code_sets,
    secondary_code_sets,
)
from lantern.sources.tables import Tables

# Runs per long. One more bit repeats the run before them, so that changes show within a long.
RUNS = 60
FACTS = ("any", "dx", "comorbid", "overweight", "induced", "severe", "pediatric", "additional")
# A missing fact and the value that would supply it, where the column holds one of the given values.
SUPPLIED_FACTS = {
    "dx": (1, (0,)),
    "comorbid": (1, (0,)),
    "bmi_band": ("BMI 30-34.9", BMI_UNSPECIFIED),
}

HISTORY = "month date, patient_id string, change string"


def run_anchors(claims: DataFrame) -> tuple[int, list[_dt.date | None]]:
    """Number of the first run's month, and the latest pharmacy claim known at each monthly run.

    Runs go from the earliest to the latest month with a pharmacy claim. One row per month reaches the session.
    """
    loaded = month_number(utc_date(F.col("loaded_at")))
    pharmacy = claims.where((F.col("feed") == ANCHOR_FEED) & F.col("service_date").isNotNull())
    found = pharmacy.groupBy(loaded.alias("loaded")).agg(F.min("service_date"), F.max("service_date")).collect()
    if not found:
        return 0, []
    first, last = min(r[1] for r in found), max(r[2] for r in found)
    start = first.year * 12 + first.month - 1
    runs = range(start, last.year * 12 + last.month)
    return start, [max((r[2] for r in found if r[0] <= run), default=None) for run in runs]


def runs_of_dates(anchors: Sequence[_dt.date | None]) -> list[tuple[_dt.date, int, int]]:
    """``(service_date, first, last)``: the runs whose window holds a date, if the claim is known by then."""
    known = [(r, a) for r, a in enumerate(anchors) if a is not None]
    window = _dt.timedelta(days=WINDOW_DAYS)
    out, day = [], known[0][1] - window
    while day <= known[-1][1]:
        inside = [r for r, a in known if a - window <= day <= a]
        if inside:  # anchors never fall, so these runs follow one another
            out.append((day, inside[0], inside[-1]))
        day += _dt.timedelta(days=1)
    return out


def codes_with_facts(code_master: DataFrame) -> DataFrame:
    """One row per code with a flag for each fact that a claim with this code states."""
    sets = primary_code_sets(code_master).unionByName(secondary_code_sets(code_master)).where(F.col("code").isNotNull())
    tests = {f: F.col("cohort") == f for f in FACTS[1:]} | {"any": F.col("cohort").isin(*PRIMARY_FLAGS)}
    facts = sets.groupBy("code").agg(*[F.max(tests[f]).alias(f) for f in FACTS])
    return facts.where(" or ".join(f"`{f}`" for f in FACTS))


def eligible_runs(claims: DataFrame, code_master: DataFrame, profile: DataFrame, start: int, anchors: Sequence[_dt.date | None]) -> DataFrame:
    """``(patient_id, word, eligible)``: bit j of ``eligible`` stands for run ``RUNS * word - 1 + j``."""
    spark = claims.sparkSession
    dates = spark.createDataFrame(runs_of_dates(anchors), "service_date date, first int, last int")
    loaded = month_number(utc_date(F.col("loaded_at"))) - F.lit(start)
    counted = (
        claims.select("patient_id", "person_id", "code", "service_date", loaded.alias("loaded"))
        .join(F.broadcast(dates), "service_date")  # one row per calendar day
        .withColumn("first", F.greatest("first", "loaded"))
        .where(F.col("first") <= F.col("last"))
        .join(broadcast_if_small(codes_with_facts(code_master)), "code")
    )
    word = F.explode(F.sequence(F.floor(F.col("first") / RUNS).cast("int"), F.floor((F.col("last") + 1) / RUNS).cast("int")))
    ranges = counted.withColumn("word", word).withColumn(
        "runs",
        F.expr(f"shiftleft(1L, least(last - {RUNS} * word + 1, {RUNS}) + 1) - shiftleft(1L, greatest(first - {RUNS} * word + 1, 0))"),
    )

    def merged(c: Column) -> Column:
        return F.coalesce(F.bit_or(c), F.lit(0).cast("bigint"))

    persons = ranges.groupBy("patient_id", "person_id", "word").agg(*[merged(F.when(F.col(f), F.col("runs"))).alias(f) for f in FACTS])
    # The funnel has a row for each person of a patient; a rule holds if it holds in one of them.
    with_dx, without_dx = F.col("dx"), F.col("any").bitwiseAND(F.bitwise_not("dx"))
    patients = (
        persons.groupBy("patient_id", "word")
        .agg(merged(with_dx).alias("dx"), merged(without_dx).alias("no_dx"), *[merged(F.col(f)).alias(f) for f in FACTS[2:]])
        .where((F.col("dx") != 0) | (F.col("no_dx") != 0))
        .withColumn("pkey", patient_key(F.col("patient_id")))
    )
    bmi = F.coalesce("bmi_band", F.lit(MISSING))
    bands = (
        profile.select(patient_key(F.col("patient_id")).alias("pkey"), bmi.alias("bmi"))
        .where(F.col("pkey").isNotNull())
        .groupBy("pkey")
        .agg(
            F.max(F.col("bmi").isin(*BMI_HIGH)).alias("high"),
            F.max(F.col("bmi") == BMI_MID).alias("mid"),
            F.max(F.col("bmi").isin(*BMI_UNSPECIFIED)).alias("unspecified"),
            F.max(~F.col("bmi").isin(*BMI_UNSPECIFIED)).alias("specified"),
        )
    )
    # Each rule of the funnel's final_eligible, over all runs at once. A patient without a profile has no BMI band.
    rule = """
        no_dx & additional & comorbid
        | if(high, dx, 0L)
        | if(mid, dx & comorbid, 0L)
        | if(specified, dx & additional & comorbid, 0L)
        | if(coalesce(unspecified, true), dx & ~pediatric & ((overweight | induced | additional) & comorbid | severe), 0L)
    """
    return patients.join(bands, "pkey", "left").select("patient_id", "word", F.expr(rule).alias("eligible")).where("eligible <> 0")


def eligibility_history(spark: SparkSession, root: str) -> DataFrame:
    """When each patient gained or lost eligibility, had the funnel run every month on the claims known by then.

    A run takes the claims loaded before the next month began (UTC); all other tables are taken as they are now.
    """
    t = Tables(spark, root)
    start, anchors = run_anchors(t.claims)
    if not any(anchors):
        return spark.createDataFrame([], HISTORY)
    found = eligible_runs(t.claims, t.code_master, t.patient_profile, start, anchors)
    # A bit differs from the one below it where eligibility changed with that run.
    changes = found.withColumn("changed", F.expr("eligible ^ shiftleft(eligible, 1)"))
    bits = F.filter(F.sequence(F.lit(1), F.lit(RUNS)), lambda j: F.getbit("changed", j) == 1)
    run = F.expr(f"{RUNS} * word - 1 + bit")
    return (
        changes.select("patient_id", "word", "eligible", F.explode(bits).alias("bit"))
        .where(run < len(anchors))
        .select(
            first_day(run + start).alias("month"),
            "patient_id",
            F.when(F.getbit("eligible", F.col("bit")) == 1, "gained").otherwise("lost").alias("change"),
        )
    )


def eligibility_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The single missing record that would make a patient eligible whom the funnel turns down.

    For each such patient the rules are applied again with one fact supplied: an obesity diagnosis, a
    comorbidity or a BMI band. A patient is listed with each fact that suffices on its own.
    """
    table = eligibility_funnel(spark, root)
    eligible = table.where("final_eligible = 1").select("patient_id").distinct()
    turned_down = table.join(broadcast_if_small(eligible), "patient_id", "left_anti").select(*FEATURE_COLUMNS)
    found = None
    for fact, (value, instead_of) in SUPPLIED_FACTS.items():
        supplied = turned_down.where(F.col(fact).isin(*instead_of)).withColumn(fact, F.lit(value))
        helped = apply_eligibility_rules(supplied).where("final_eligible = 1").select("patient_id", F.lit(fact).alias("fact"))
        found = helped if found is None else found.unionByName(helped)
    return found.distinct()
