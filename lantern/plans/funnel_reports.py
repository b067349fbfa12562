"""Reports over claims, profiles, plans and the funnel's eligibility table.

These answer the questions analysts ask around a funnel run: how big each
cohort is, where patients drop out, which inputs are dirty (unknown plans,
near-miss codes, conflicting profiles, late or cross-reported claims) and how
coverage and plans move over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lantern.functions.dates import first_day, month_number, utc_date
from lantern.operators.joins import broadcast_if_small
from lantern.operators.parts import in_parts
from lantern.operators.ranking import dominant
from lantern.plans.funnel import (
    MISSING,
    PRIMARY_COHORTS,
    PRIMARY_FLAGS,
    WINDOW_DAYS,
    FunnelRun,
    age_band,
    cohort_events,
    crosswalk_names,
    patient_key,
    plan_table_of,
    primary_code_sets,
    secondary_code_sets,
    window_bounds,
)
from lantern.sources.tables import Tables

PHARMACY_FEEDS = ("rx_obesity", "rx_diabetes")
LATE_AFTER_DAYS = 30


def _all_code_sets(code_master: DataFrame) -> DataFrame:
    return primary_code_sets(code_master).unionByName(secondary_code_sets(code_master))


def flag_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, person and primary cohort: event count and first/last service date."""
    t = Tables(spark, root)
    bounds = window_bounds(t.claims)
    events = cohort_events(t.claims, primary_code_sets(t.code_master), bounds, PRIMARY_COHORTS)
    return events.groupBy("patient_id", "person_id", "cohort").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("service_date").alias("first_date"),
        F.max("service_date").alias("last_date"),
    )


def _window_events_all(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_events(t.claims, _all_code_sets(t.code_master), window_bounds(t.claims), None)


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients and matching claim lines per cohort in the two-year window."""
    return _window_events_all(spark, root).groupBy("cohort").agg(
        F.countDistinct("patient_id").alias("patients"),
        F.count(F.lit(1)).alias("claim_lines"),
    )


def approx_cohort_patients(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients per cohort from a HyperLogLog++ sketch (about 1% relative error)."""
    return _window_events_all(spark, root).groupBy("cohort").agg(
        F.approx_count_distinct("patient_id", rsd=0.01).cast("double").alias("patients_est")
    )


def rolling_cohort_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagged patients per cohort as each month-end run would have seen them.

    An event counts at the month ends of the 730 days from its date on. A patient
    enters a cohort's count where such a range begins and leaves it where the
    range ends, so a running sum over the months gives all counts at once.
    """
    t = Tables(spark, root)
    span = t.claims.agg(F.min("service_date"), F.max("service_date")).first()
    if span[0] is None:
        return spark.createDataFrame([], "anchor date, cohort string, patients bigint")

    def month_end(date):  # number of the latest month end up to a date
        return month_number(F.date_add(date, 1)) - 1

    keys = ["patient_id", "cohort"]
    d = F.col("service_date")
    ranges = (
        cohort_events(t.claims, primary_code_sets(t.code_master), None, PRIMARY_FLAGS, ("patient_id", "service_date"))
        .where(d.isNotNull())
        .groupBy(*keys, month_number(d).alias("first"))
        .agg(F.max(month_end(F.date_add(d, WINDOW_DAYS))).alias("last"))
    )
    # Later ranges end later, so a range adds the months behind the one before it.
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("first"))
    added = ranges.withColumn("first", F.greatest("first", before + 1)).where(F.col("first") <= F.col("last"))
    steps = added.select(
        "cohort", F.inline(F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("step")), F.struct((F.col("last") + 1).alias("month"), F.lit(-1).alias("step"))))
    ).groupBy("cohort", "month").agg(F.sum("step").alias("step"))
    # From here on there is one row per cohort and month.
    months = F.sequence(month_number(F.lit(span[0])), month_end(F.lit(span[1])))
    calendar = steps.select("cohort").distinct().where(month_number(F.lit(span[0])) <= month_end(F.lit(span[1])))
    every = calendar.select("cohort", F.explode(months).alias("month"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy("cohort").orderBy("month")
    counted = steps.join(every, ["cohort", "month"], "full").withColumn("patients", F.sum(F.coalesce("step", F.lit(0))).over(so_far))
    return counted.where(F.col("asked") & (F.col("patients") > 0)).select(F.last_day(first_day(F.col("month"))).alias("anchor"), "cohort", "patients")


def _eligibility(spark: SparkSession, root: str) -> DataFrame:
    # Nothing is published: a report leaves the monthly table as it is.
    return FunnelRun(spark, root, persist=False).eligibility()


def funnel_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients meeting each funnel stage."""
    e = _eligibility(spark, root)
    one = F.lit(1)
    any_rule = (
        (F.col("high_bmi") == 1) | (F.col("mid_bmi") == 1) | (F.col("unspec_overweight") == 1)
        | (F.col("additional_dx") == 1) | (F.col("unspec_severe") == 1)
    )
    stages = [
        ("flagged", F.lit(True)),
        ("dx", F.col("dx") == one),
        ("any_rule", any_rule),
        ("final_eligible", F.col("final_eligible") == one),
        ("adult_eligible", F.col("adult_eligible") == one),
        ("work_eligible", F.col("work_eligible") == one),
        ("has_plan", F.col("final_plan") != MISSING),
        ("opted_in", (F.col("opt_in") == "OPT-IN") & (F.col("final_eligible") == one)),
    ]
    tags = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in stages]))
    counted = (
        e.select(F.explode(tags).alias("stage"), "patient_id")
        .groupBy("stage")
        .agg(F.countDistinct("patient_id").alias("patients"))
    )
    names = spark.createDataFrame([(n,) for n, _ in stages], "stage string")
    return names.join(counted, "stage", "left").select(
        "stage", F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients")
    )


def eligibility_summary(spark: SparkSession, root: str) -> DataFrame:
    e = _eligibility(spark, root)
    return e.groupBy("age_band", "gender", "final_method").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("patient_id").alias("patients"),
        F.countDistinct(F.when(F.col("final_eligible") == 1, F.col("patient_id"))).alias("eligible"),
        F.countDistinct(F.when(F.col("work_eligible") == 1, F.col("patient_id"))).alias("work_eligible"),
    )


def plan_mix(spark: SparkSession, root: str) -> DataFrame:
    e = _eligibility(spark, root)
    return e.groupBy("final_plan", "final_method", "status_brand_a").agg(
        F.countDistinct("patient_id").alias("patients"),
        F.countDistinct(F.when(F.col("final_eligible") == 1, F.col("patient_id"))).alias("eligible"),
    )


def profile_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose profile rows disagree on age band, gender or BMI band."""
    p = Tables(spark, root).patient_profile
    keyed = p.select(
        patient_key(F.col("patient_id")).alias("patient_key"),
        age_band(F.col("age")).alias("age_band"),
        "gender",
        "bmi_band",
    ).where(F.col("patient_key").isNotNull())

    def distinct_with_null(c: str):
        # count_distinct skips nulls; a null value counts as one more value.
        return F.countDistinct(c) + F.max(F.col(c).isNull().cast("int"))

    out = keyed.groupBy("patient_key").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_null("age_band").alias("age_bands"),
        distinct_with_null("gender").alias("genders"),
        distinct_with_null("bmi_band").alias("bmi_bands"),
    )
    return out.where(
        (F.col("rows") >= 2)
        & ((F.col("age_bands") > 1) | (F.col("genders") > 1) | (F.col("bmi_bands") > 1))
    )


def profile_match(spark: SparkSession, root: str) -> DataFrame:
    """How many profile rows each claims patient matches across zero padding."""
    t = Tables(spark, root)
    patients = t.claims.select("patient_id").distinct().withColumn("pkey", patient_key(F.col("patient_id")))
    prof = (
        t.patient_profile.select(patient_key(F.col("patient_id")).alias("pkey"), "age")
        .where(F.col("pkey").isNotNull())
        .groupBy("pkey")
        .agg(F.count(F.lit(1)).alias("profile_rows"), F.countDistinct("age").alias("distinct_ages"))
    )
    return patients.join(prof, "pkey", "left").select(
        "patient_id",
        F.coalesce("profile_rows", F.lit(0)).cast("bigint").alias("profile_rows"),
        F.coalesce("distinct_ages", F.lit(0)).cast("bigint").alias("distinct_ages"),
    )


def near_miss_codes(spark: SparkSession, root: str) -> DataFrame:
    """Claim codes that match a code set only after trimming spaces and upper-casing."""
    t = Tables(spark, root)
    set_codes = _all_code_sets(t.code_master).where(F.col("code").isNotNull()).select("code").distinct()
    lines = t.claims.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("lines"))
    misses = lines.join(broadcast_if_small(set_codes), "code", "left_anti")
    normal = set_codes.select(
        F.upper(F.trim(F.col("code"))).alias("norm"), F.col("code").alias("matched_code")
    ).groupBy("norm").agg(F.min("matched_code").alias("matched_code"))
    return misses.withColumn("norm", F.upper(F.trim(F.col("code")))).join(
        broadcast_if_small(normal), "norm"
    ).select("code", "matched_code", "lines")


def orphan_claim_plans(spark: SparkSession, root: str) -> DataFrame:
    """Claim plan ids that no plan dimension knows."""
    t = Tables(spark, root)
    known = t.plans.select("plan_id").distinct()
    orphans = t.claims.where(F.col("plan_id").isNotNull()).join(
        broadcast_if_small(known), "plan_id", "left_anti"
    )
    return orphans.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("patient_id").alias("patients")
    )


def late_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claim lines arriving more than thirty days after service, per feed and service month."""
    c = Tables(spark, root).claims.where(F.col("service_date").isNotNull())
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("service_date"))
    return (
        c.select("feed", F.trunc("service_date", "month").alias("service_month"), lag.alias("lag"))
        .groupBy("feed", "service_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("lag") > LATE_AFTER_DAYS, 1)).alias("late_lines"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
    )


def cross_feed_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claim ids reported in two or more feeds."""
    c = Tables(spark, root).claims
    out = c.groupBy("claim_id").agg(
        F.array_sort(F.collect_set("feed")).alias("feeds"), F.count(F.lit(1)).alias("lines")
    )
    return out.where(F.size("feeds") >= 2)


def coverage_trend(spark: SparkSession, root: str) -> DataFrame:
    s = Tables(spark, root).coverage_snapshots
    return s.groupBy("month", "brand", "status").agg(
        F.sum("lives").alias("lives"), F.countDistinct("plan_id").alias("plans")
    )


def coverage_status_changes(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-month changes of each plan's dominant status per brand."""
    s = Tables(spark, root).coverage_snapshots.where(F.col("plan_id").isNotNull())
    rows = s.select("plan_id", "brand", "month", "status", "lives").distinct()
    w = Window.partitionBy("plan_id", "brand", "month").orderBy(F.col("lives").desc_nulls_last())
    top = rows.withColumn("rk", F.rank().over(w)).where(F.col("rk") == 1)
    monthly = top.groupBy("plan_id", "brand", "month").agg(
        F.array_join(F.array_sort(F.collect_set("status")), "|").alias("status")
    )
    prev = Window.partitionBy("plan_id", "brand").orderBy("month")
    with_prev = monthly.select(
        "plan_id",
        "brand",
        "month",
        "status",
        F.lag("month").over(prev).alias("prev_month"),
        F.lag("status").over(prev).alias("prev_status"),
    )
    return with_prev.where(F.col("prev_month").isNotNull() & (F.col("status") != F.col("prev_status")))


def plan_switchers(spark: SparkSession, root: str) -> DataFrame:
    """Patients whose dominant plan differs from their closest earlier claim year."""
    t = Tables(spark, root)
    c = (
        t.claims.where(F.col("service_date").isNotNull())
        .select(
            "patient_id",
            "plan_id",
            "claim_id",
            F.year("service_date").alias("year"),
            plan_table_of(F.col("feed")).alias("plan_table"),
        )
    )
    methods = t.plans.select("plan_id", "plan_table", F.col("payment_method").alias("method"))
    priced = in_parts(c, "patient_id", "plan_id", "claim_id").join(broadcast_if_small(methods), ["plan_id", "plan_table"], "left")
    yearly = dominant(priced, ["patient_id", "year"], ["plan_id", "method"], "claim_id", "claims")
    w = Window.partitionBy("patient_id").orderBy("year")
    out = yearly.select(
        "patient_id",
        "year",
        "plan_id",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("plan_id").over(w).alias("prev_plan"),
    )
    return out.where(F.col("prev_year").isNotNull() & ~F.col("plan_id").eqNullSafe(F.col("prev_plan")))


def unmatched_opt_in_names(spark: SparkSession, root: str) -> DataFrame:
    """Opt-in sheet rows whose plan name matches no crosswalk name."""
    t = Tables(spark, root)
    names = crosswalk_names(t.plan_crosswalk).select("name").where(F.col("name").isNotNull())
    exact = names.select(F.upper("name").alias("u")).distinct()
    trimmed = names.select(F.upper(F.trim("name")).alias("ut")).distinct()
    sheet = t.opt_in_sheet.select(
        F.col("final_plan_name").alias("plan_name"), F.col("final_opt_in").alias("opt_in")
    ).distinct()
    keyed = sheet.withColumn("u", F.upper("plan_name")).withColumn("ut", F.upper(F.trim("plan_name")))
    unmatched = keyed.join(broadcast_if_small(exact), "u", "left_anti")
    near = trimmed.withColumn("near_match", F.lit(True))
    return unmatched.join(broadcast_if_small(near), "ut", "left").select(
        "plan_name", "opt_in", F.coalesce("near_match", F.lit(False)).alias("near_match")
    )


def approx_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, p90 and p99 of quantity and days supply per pharmacy feed (rank error 1e-4)."""
    c = Tables(spark, root).claims.where(F.col("feed").isin(*PHARMACY_FEEDS))
    qs = [0.5, 0.9, 0.99]
    acc = 10000
    agg = c.groupBy("feed").agg(
        F.percentile_approx(F.col("quantity"), qs, acc).alias("q"),
        F.percentile_approx(F.col("days_supply").cast("double"), qs, acc).alias("d"),
    )
    cols = [F.col("feed")]
    for name, arr in (("quantity", "q"), ("days_supply", "d")):
        for i, q in enumerate(qs):
            cols.append(F.col(arr)[i].cast("double").alias(f"{name}_p{int(round(q * 100))}"))
    return agg.select(*cols)


# Counters of a feed's sketch.
TRACKED_CODES = 10000


def approx_top_codes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequent codes per feed, with estimated counts.

    Each feed has a frequent-items sketch of at most ``TRACKED_CODES`` counters, however many codes it
    holds. Sketches are merged across tasks. Counts are off by less than a thousandth of the feed's rows.
    """
    c = Tables(spark, root).claims.where(F.col("code").isNotNull())
    # More than k are taken from the sketch, so that codes with equal counts are ranked by name.
    top = c.groupBy("feed").agg(F.expr(f"approx_top_k(code, {50 * k}, {TRACKED_CODES})").alias("top"))
    w = Window.partitionBy("feed").orderBy(F.col("lines_est").desc(), F.col("code").asc())
    return (
        top.select("feed", F.inline("top").alias("code", "lines_est"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("feed", F.col("rank").cast("int"), "code", "lines_est")
    )


__all__ = [
    "approx_cohort_patients", "approx_quantity_quantiles", "approx_top_codes", "cohort_sizes",
    "coverage_status_changes", "coverage_trend", "cross_feed_claims",
    "eligibility_summary", "flag_cohorts", "funnel_stage_counts", "late_claims", "near_miss_codes",
    "orphan_claim_plans", "plan_mix", "plan_switchers", "profile_conflicts", "profile_match",
    "rolling_cohort_counts", "unmatched_opt_in_names",
]

