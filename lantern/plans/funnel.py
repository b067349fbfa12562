"""Monthly cohort funnel: code sets, cohort flags, plan attribution, features, eligibility.

The funnel answers, once a month: which patients had a qualifying claim in the
two years before the latest pharmacy claim, which payer plan and payment method
they belong to, and which eligibility rules they meet.

Functions named after a job take ``(spark, root)``, read the raw tables under
``root`` and return a DataFrame; the other functions are DataFrame-to-DataFrame
building blocks. Code lists, brands and dates are parameters with the funnel's
defaults.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.functions.rules import band, classify, contains_any, flag, is_set
from lantern.operators.joins import broadcast_if_small
from lantern.operators.parts import in_parts
from lantern.operators.ranking import dominant, tied_top_rows
from lantern.session import storage_root
from lantern.sources.sinks import replace_and_read
from lantern.sources.tables import Tables

# Brand and class names used by the code-set rules.
INJECTABLE_BRANDS = ("ZELVORA", "WENTARO", "SAXILO")
TARGET_BRAND = "ZELVORA"
PAIR_BRANDS = ("WENTARO", "SAXILO")
BRAND_A = "MOUNTARA"
BRAND_B = "OZIRA"
GLP1_CLASS = "GLP1"
EXCLUDED_T2D_CLASSES = ("GLUCAGON_MKT", "OTHERS")

# Pregnancy-related obesity codes: O99.210 to O99.215 and O99.840 to O99.845.
PREGNANCY_CODES = tuple(f"O99.21{i}" for i in range(6)) + tuple(f"O99.84{i}" for i in range(6))

# Secondary code lists.
COMORBID_LISTS = ("DX_CV", "DX_OSA", "DX_HYP", "DX_DYS")
INDUCED_CODES = ("E66.1", "E66.0", "E66.9", "E66.8", "E66.09")
SEVERE_CODES = ("E66.01", "E66.2")
OVERWEIGHT_CODES = ("E66",)
PEDIATRIC_CODES = ("Z68.53", "Z68.54")

# Diabetes-type keywords, tested as literal substrings of the upper-cased text.
UNSPECIFIED_TYPE = ("UNSPECIFIED TYPE",)
TYPE2_TERMS = ("TYPE2", "TYPE 2 ", "TYPE II ", "TYPEII ", "TYPE||", "TYPE || ")
TYPE1_TERMS = ("TYPE1", "TYPE 1 ", "TYPE I ", "TYPEI", "TYPE|", "TYPE | ")

PRIMARY_COHORTS = (
    "rx_any", "rx_injectable", "rx_target", "rx_pair", "rx_oral_brand", "rx_generic",
    "rx_class", "rx_t2d", "rx_brand_a", "rx_brand_b", "dx", "px", "dx_secondary",
)
PRIMARY_FLAGS = ("rx_injectable", "rx_any", "rx_target", "dx", "px", "rx_class", "dx_secondary")
SECONDARY_FLAGS = ("pediatric", "severe", "overweight", "induced", "comorbid", "additional")

ANCHOR_FEED = "rx_obesity"
WINDOW_DAYS = 730
GUESS_SINCE = _dt.date(2022, 1, 1)
OBESITY_FEEDS = ("rx_obesity", "rx_diabetes", "mx_obesity")
DIABETES_FEEDS = ("dx_diabetes",)

STATUS_BRANDS = {"status_brand_a": "ZELVORA", "status_brand_b": "WENTARO"}
MANY_PAYER_RELATIONS = ("MANY CLAIMS PLANS TO MANY PAYER PLANS", "ONE CLAIMS PLAN TO MANY PAYER PLANS")
OPT_IN_OVERRIDES = {"0000079811": "OPT-IN"}

# Age bands: half-open ranges starting at these ages; 65 falls in '56-65'.
AGE_EDGES = (0, 13, 18, 26, 36, 46, 56, 66)
AGE_LABELS = ("0-12", "13-17", "18-25", "26-35", "36-45", "46-55", "56-65", "65+")
MISSING = "-"
PATIENT_KEY_WIDTH = 15

BMI_HIGH = ("BMI 30-34.9", "BMI 35-39.9", "BMI 40+")
BMI_MID = "BMI 27-29.9"
BMI_UNSPECIFIED = ("-", "Other or unspecified obesity")
MINOR_BANDS = ("0-12", "13-17")

FEATURE_COLUMNS = (
    "patient_id", "person_id", *PRIMARY_FLAGS,
    "recorded_plan", "recorded_method", "guessed_method", "final_method", "final_plan",
    "status_brand_a", "status_brand_b", "age_band", "gender", "opt_in", "bmi_band",
    *SECONDARY_FLAGS,
)
ATTRIBUTION_COLUMNS = (
    "recorded_plan", "recorded_method", "guessed_plan", "guessed_method", "final_plan", "final_method",
)
RULE_FLAGS = (
    "high_bmi", "mid_bmi", "unspec_overweight", "additional_dx", "unspec_severe",
    "unspec_pediatric", "pediatric_only", "adult_eligible", "work_eligible", "final_eligible",
)


# ---------------------------------------------------------------- code sets


def diabetes_type(description: Column) -> Column:
    """TYPE 1 / TYPE 2 / OTHERS from free text; first matching rule wins."""
    u = F.upper(description)
    has_diabetes = F.instr(u, "DIABETES") > 0
    return classify(
        u,
        [
            ("OTHERS", contains_any(u, UNSPECIFIED_TYPE)),
            ("TYPE 2", has_diabetes & contains_any(u, TYPE2_TERMS)),
            ("TYPE 1", has_diabetes & contains_any(u, TYPE1_TERMS)),
        ],
        "OTHERS",
    )


def classify_diabetes(code_master: DataFrame) -> DataFrame:
    return (
        code_master.where(F.col("list_name") == "diabetes_dx")
        .select("code", "description")
        .distinct()
        .withColumn("type_flag", diabetes_type(F.col("description")))
    )


def _tagged(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """One scan: each row yields one (cohort, code) per rule it passes."""
    tags = F.array_compact(F.array(*[F.when(test, F.lit(label)) for label, test in rules]))
    return df.select(F.explode(tags).alias("cohort"), "code")


def primary_code_sets(code_master: DataFrame) -> DataFrame:
    """The thirteen primary cohorts as distinct ``(cohort, code)`` rows."""
    lst, brand = F.col("list_name"), F.col("brand")
    drug_class, branded = F.col("drug_class"), F.col("is_branded")
    obesity_drug = lst == "obesity_drugs"
    diabetes_drug = lst == "diabetes_drugs"
    dx_secondary = (
        (lst == "diabetes_dx")
        & (diabetes_type(F.col("description")) == "TYPE 2")
        & ~F.col("code").startswith("O")
    )
    rules = [
        ("rx_any", obesity_drug),
        ("rx_injectable", obesity_drug & brand.isin(*INJECTABLE_BRANDS)),
        ("rx_target", obesity_drug & (brand == TARGET_BRAND)),
        ("rx_pair", obesity_drug & brand.isin(*PAIR_BRANDS)),
        ("rx_oral_brand", obesity_drug & ~brand.isin(*INJECTABLE_BRANDS) & (branded == "Y")),
        ("rx_generic", obesity_drug & (branded == "N")),
        ("rx_class", diabetes_drug & (drug_class == GLP1_CLASS)),
        (
            "rx_t2d",
            diabetes_drug
            & (F.col("patient_type") == "TYPE 2")
            & ~drug_class.isin(*EXCLUDED_T2D_CLASSES),
        ),
        ("rx_brand_a", diabetes_drug & (brand == BRAND_A)),
        ("rx_brand_b", diabetes_drug & (brand == BRAND_B)),
        (
            "dx",
            (lst == "obesity_dx")
            | ((lst == "diagnosis_dim") & F.col("code").isin(*PREGNANCY_CODES)),
        ),
        ("px", lst == "obesity_px"),
        ("dx_secondary", dx_secondary),
    ]
    return _tagged(code_master, rules).distinct()


def secondary_code_sets(code_master: DataFrame) -> DataFrame:
    """Comorbidity and obesity-detail cohorts; pregnancy codes that are obesity codes are excluded."""
    lst, code = F.col("list_name"), F.col("code")
    obesity = lst == "obesity_dx"
    rules = [
        ("comorbid", lst.isin(*COMORBID_LISTS)),
        ("induced", obesity & code.isin(*INDUCED_CODES)),
        ("severe", obesity & code.isin(*SEVERE_CODES)),
        ("overweight", obesity & code.isin(*OVERWEIGHT_CODES)),
        ("pediatric", obesity & code.isin(*PEDIATRIC_CODES)),
        ("additional", (lst == "diagnosis_dim") & code.isin(*PREGNANCY_CODES)),
    ]
    tagged = _tagged(code_master.where(code.isNotNull()), rules)
    obesity_codes = code_master.where(obesity & code.isNotNull()).select("code").distinct()
    additional = tagged.where(F.col("cohort") == "additional").join(
        F.broadcast(obesity_codes), "code", "left_anti"
    )
    return (
        tagged.where(F.col("cohort") != "additional")
        .unionByName(additional.select("cohort", "code"))
        .distinct()
    )


# ---------------------------------------------------------------- events and flags


def anchor_date(claims: DataFrame, feed: str = ANCHOR_FEED) -> _dt.date | None:
    """Latest service date of ``feed``; one small aggregate, evaluated now.

    Resolving the anchor up front turns the window into literal date bounds
    that reach the Parquet scan as pushed filters.
    """
    return claims.where(F.col("feed") == feed).agg(F.max("service_date")).first()[0]


def window_bounds(claims: DataFrame, days: int = WINDOW_DAYS) -> tuple[_dt.date, _dt.date] | None:
    anchor = anchor_date(claims)
    if anchor is None:
        return None
    return anchor - _dt.timedelta(days=days), anchor


def cohort_events(
    claims: DataFrame,
    code_sets: DataFrame,
    bounds: tuple[_dt.date, _dt.date] | None,
    cohorts: Sequence[str] | None = None,
    columns: Sequence[str] = ("patient_id", "person_id", "service_date"),
) -> DataFrame:
    """Claims rows whose code exactly equals a code set code, one row per matching cohort.

    ``bounds`` is an inclusive service-date window, or None for no window.
    The code sets are derived from a constant list table, so they are
    broadcast and the claims side is never shuffled for this join.
    """
    sets = code_sets.where(F.col("code").isNotNull())
    if cohorts is not None:
        sets = sets.where(F.col("cohort").isin(*cohorts))
    c = claims.where(F.col("code").isNotNull())
    if bounds is not None:
        c = c.where(F.col("service_date").between(F.lit(bounds[0]), F.lit(bounds[1])))
    return c.select("code", *columns).join(broadcast_if_small(sets), "code").drop("code")


def cohort_flags(events: DataFrame, keys: Sequence[str], cohorts: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with a 0/1 column per cohort (map-side combined)."""
    return events.groupBy(*keys).agg(
        *[F.max(flag(F.col("cohort") == c)).alias(c) for c in cohorts]
    )


def _empty_like(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


_UNSET = object()


def primary_flags_from(claims: DataFrame, code_sets: DataFrame, bounds=_UNSET) -> DataFrame:
    bounds = window_bounds(claims) if bounds is _UNSET else bounds
    if bounds is None:
        return _empty_like(
            claims.sparkSession,
            "patient_id string, person_id string, " + ", ".join(f"{c} int" for c in PRIMARY_FLAGS),
        )
    events = cohort_events(claims, code_sets, bounds, PRIMARY_FLAGS, ("patient_id", "person_id"))
    return cohort_flags(events, ["patient_id", "person_id"], PRIMARY_FLAGS)


def secondary_flags_from(claims: DataFrame, code_sets: DataFrame, bounds=_UNSET) -> DataFrame:
    bounds = window_bounds(claims) if bounds is _UNSET else bounds
    if bounds is None:
        return _empty_like(
            claims.sparkSession,
            "patient_id string, " + ", ".join(f"{c} int" for c in SECONDARY_FLAGS),
        )
    events = cohort_events(claims, code_sets, bounds, SECONDARY_FLAGS, ("patient_id",))
    return cohort_flags(events, ["patient_id"], SECONDARY_FLAGS)


# ---------------------------------------------------------------- plan attribution


def patient_key(col: Column) -> Column:
    """Ids of at most 15 characters, zero-padded to 15; longer ids get null and never match."""
    return F.when(F.length(col) <= PATIENT_KEY_WIDTH, F.lpad(col, PATIENT_KEY_WIDTH, "0"))


def plan_table_of(feed: Column) -> Column:
    """Which plan dimension prices a feed's claims."""
    return F.when(feed.isin(*OBESITY_FEEDS), F.lit("obesity")).when(
        feed.isin(*DIABETES_FEEDS), F.lit("diabetes")
    )


def dominant_plans(claims: DataFrame, plans: DataFrame, since: _dt.date = GUESS_SINCE) -> DataFrame:
    """Per patient, the (plan_id, method) pair with the most distinct claims since ``since``."""
    c = claims.where(F.col("service_date") >= F.lit(since)).select(
        "patient_id", "plan_id", "claim_id", plan_table_of(F.col("feed")).alias("plan_table")
    )
    methods = plans.select("plan_id", "plan_table", F.col("payment_method").alias("method"))
    # All claims of a patient lie together, so counting, ranking and joining by patient work on parts of bounded size.
    priced = in_parts(c, "patient_id").join(broadcast_if_small(methods), ["plan_id", "plan_table"], "left")
    return dominant(priced, ["patient_id"], ["plan_id", "method"], "claim_id", "claims")


def attribute_plans(
    base: DataFrame, profile: DataFrame, plans: DataFrame, claims: DataFrame
) -> DataFrame:
    """Recorded frequent plan from the profile, else the dominant plan of recent claims."""
    recorded = profile.select(
        patient_key(F.col("patient_id")).alias("pkey"),
        F.coalesce("frequent_plan_y0", "frequent_plan_y1", "frequent_plan_y2").alias("recorded_plan"),
    ).where(F.col("pkey").isNotNull())
    obesity_methods = plans.where(F.col("plan_table") == "obesity").select(
        F.col("plan_id").alias("recorded_plan"), F.col("payment_method").alias("recorded_method")
    )
    b = base.withColumn("pkey", patient_key(F.col("patient_id")))
    with_recorded = b.join(recorded, "pkey", "left").join(
        broadcast_if_small(obesity_methods), "recorded_plan", "left"
    )
    # Of all patients: picking those of ``base`` first would sort the claims once more, in partitions that grow with them.
    guess = dominant_plans(claims, plans).select(
        "patient_id",
        F.col("plan_id").alias("guessed_plan"),
        F.col("method").alias("guessed_method"),
    )
    return with_recorded.join(guess, "patient_id", "left").select(
        *base.columns,
        "recorded_plan",
        "recorded_method",
        "guessed_plan",
        "guessed_method",
        F.coalesce("recorded_plan", "guessed_plan").alias("final_plan"),
        F.coalesce("recorded_method", "guessed_method").alias("final_method"),
    )


# ---------------------------------------------------------------- lookups


def resolve_opt_in(sheet: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct (plan_id, opt_in) pairs from sheet names matched case-insensitively."""
    names = crosswalk_names(crosswalk).select("plan_id", F.upper("name").alias("uname"))
    rows = sheet.select(
        F.upper("final_plan_name").alias("uname"), F.col("final_opt_in").alias("opt_in")
    )
    matched = rows.join(names, "uname")
    opt_in = F.col("opt_in")
    for plan_id, value in OPT_IN_OVERRIDES.items():
        opt_in = F.when(F.col("plan_id") == plan_id, F.lit(value)).otherwise(opt_in)
    return matched.select("plan_id", opt_in.alias("opt_in")).distinct()


def crosswalk_names(crosswalk: DataFrame) -> DataFrame:
    """The payer-facing name of each crosswalk row."""
    name = F.when(F.col("relationship").isin(*MANY_PAYER_RELATIONS), F.col("plan_name")).otherwise(
        F.col("org_name")
    )
    return crosswalk.select("plan_id", name.alias("name"))


def latest_month(snapshots: DataFrame):
    return snapshots.agg(F.max("month")).first()[0]


def dominant_coverage(snapshots: DataFrame, brands: Sequence[str] = ("ZELVORA", "WENTARO")) -> DataFrame:
    """Per brand and plan, every status tied for most lives in the latest month of the table."""
    m = latest_month(snapshots)
    if m is None:
        return _empty_like(snapshots.sparkSession, "brand string, plan_id string, status string, lives bigint")
    rows = (
        snapshots.where((F.col("month") == F.lit(m)) & F.col("brand").isin(*brands))
        .where(F.col("plan_id").isNotNull())
        .select("brand", "plan_id", "status", "lives")
        .distinct()
    )
    return tied_top_rows(rows, ["brand", "plan_id"], [F.col("lives").desc_nulls_last()])


def age_band(age: Column) -> Column:
    return band(age, AGE_EDGES, AGE_LABELS, MISSING)


def enrich_features(
    attributed: DataFrame,
    coverage: DataFrame,
    profile: DataFrame,
    opt_in: DataFrame,
    secondary: DataFrame,
) -> DataFrame:
    """Left-join every lookup (each match makes a row), then apply defaults."""
    out = attributed.withColumn("pkey", patient_key(F.col("patient_id")))
    for column, brand in STATUS_BRANDS.items():
        statuses = coverage.where(F.col("brand") == brand).select(
            F.col("plan_id").alias("final_plan"), F.col("status").alias(column)
        )
        out = out.join(broadcast_if_small(statuses), "final_plan", "left")
    keyed = profile.select(
        patient_key(F.col("patient_id")).alias("pkey"), "age", "gender", "bmi_band"
    ).where(F.col("pkey").isNotNull())
    demographics = keyed.select("pkey", age_band(F.col("age")).alias("age_band"), "gender").distinct()
    bmi = keyed.select("pkey", "bmi_band").distinct()
    out = out.join(demographics, "pkey", "left").join(bmi, "pkey", "left")
    out = out.join(
        broadcast_if_small(opt_in.select(F.col("plan_id").alias("final_plan"), "opt_in")),
        "final_plan",
        "left",
    )
    out = out.join(secondary, "patient_id", "left")
    text_defaults = [
        "recorded_plan", "recorded_method", "guessed_method", "final_method", "final_plan",
        "status_brand_a", "status_brand_b", "age_band", "gender", "opt_in", "bmi_band",
    ]
    cols = []
    for c in FEATURE_COLUMNS:
        if c in text_defaults:
            cols.append(F.coalesce(F.col(c), F.lit(MISSING)).alias(c))
        elif c in PRIMARY_FLAGS or c in SECONDARY_FLAGS:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def apply_eligibility_rules(features: DataFrame) -> DataFrame:
    """Add the ten 0/1 rule flags; later rules read earlier ones. No row is removed."""
    bmi = F.col("bmi_band")
    unspec = bmi.isin(*BMI_UNSPECIFIED)
    minor = F.col("age_band").isin(*MINOR_BANDS)
    dx = is_set("dx")
    comorbid = is_set("comorbid")
    step1 = features.withColumns(
        {
            "high_bmi": flag(dx & bmi.isin(*BMI_HIGH)),
            "mid_bmi": flag(dx & (bmi == BMI_MID) & comorbid),
            "unspec_overweight": flag(
                dx & unspec & (is_set("overweight") | is_set("induced")) & comorbid
            ),
            "additional_dx": flag(is_set("additional") & comorbid),
            "unspec_severe": flag(dx & unspec & is_set("severe")),
            "unspec_pediatric": flag(dx & unspec & is_set("pediatric")),
        }
    )
    any_rule = (
        is_set("high_bmi") | is_set("mid_bmi") | is_set("unspec_overweight")
        | is_set("additional_dx") | is_set("unspec_severe")
    )
    step2 = step1.withColumn(
        "pediatric_only",
        flag(
            is_set("unspec_pediatric")
            & ~(is_set("mid_bmi") | is_set("unspec_overweight") | is_set("unspec_severe"))
        ),
    )
    step3 = step2.withColumn(
        "adult_eligible", flag(any_rule & ~is_set("pediatric_only") & ~minor)
    ).withColumn("final_eligible", flag(any_rule & ~is_set("unspec_pediatric")))
    step4 = step3.withColumn("work_eligible", flag(is_set("adult_eligible") & ~is_set("rx_class")))
    return step4.select(*FEATURE_COLUMNS, *RULE_FLAGS)


# ---------------------------------------------------------------- jobs


class FunnelRun:
    """One funnel run over the raw tables under ``root``.

    Intermediates that are read more than once (code sets, primary flags) are
    published under the shared storage root and re-read, which also cuts the
    lineage of the downstream plan.
    """

    def __init__(self, spark: SparkSession, root: str, persist: bool = True):
        self.spark = spark
        self.t = Tables(spark, root)
        self.persist = persist
        self.out = storage_root(spark, root) if persist else None

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return replace_and_read(df, f"{self.out}/{name}") if self.persist else df

    def bounds(self):
        """The two-year window, resolved once per run."""
        if not hasattr(self, "_bounds"):
            self._bounds = window_bounds(self.t.claims)
        return self._bounds

    def primary_sets(self) -> DataFrame:
        if not hasattr(self, "_ps"):
            self._ps = self._keep(primary_code_sets(self.t.code_master), "primary_code_sets")
        return self._ps

    def secondary_sets(self) -> DataFrame:
        if not hasattr(self, "_ss"):
            self._ss = self._keep(secondary_code_sets(self.t.code_master), "secondary_code_sets")
        return self._ss

    def primary_flags(self) -> DataFrame:
        if not hasattr(self, "_pf"):
            self._pf = self._keep(
                primary_flags_from(self.t.claims, self.primary_sets(), self.bounds()), "primary_flags"
            )
        return self._pf

    def secondary_flags(self) -> DataFrame:
        return secondary_flags_from(self.t.claims, self.secondary_sets(), self.bounds())

    def attribution(self) -> DataFrame:
        return attribute_plans(
            self.primary_flags(), self.t.patient_profile, self.t.plans, self.t.claims
        ).select("patient_id", "person_id", *ATTRIBUTION_COLUMNS)

    def features(self) -> DataFrame:
        base = self.primary_flags()
        attributed = attribute_plans(base, self.t.patient_profile, self.t.plans, self.t.claims)
        return enrich_features(
            attributed,
            dominant_coverage(self.t.coverage_snapshots),
            self.t.patient_profile,
            resolve_opt_in(self.t.opt_in_sheet, self.t.plan_crosswalk),
            self.secondary_flags(),
        )

    def eligibility(self) -> DataFrame:
        table = apply_eligibility_rules(self.features())
        return self._keep(table, "eligibility") if self.persist else table


def build_code_sets(spark: SparkSession, root: str) -> DataFrame:
    """Primary cohort code sets, persisted as the current code-set table."""
    return FunnelRun(spark, root).primary_sets()


def secondary_code_sets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secondary cohort code sets, persisted as the current secondary code-set table."""
    return FunnelRun(spark, root).secondary_sets()


def classify_diabetes_text(spark: SparkSession, root: str) -> DataFrame:
    return classify_diabetes(Tables(spark, root).code_master)


def primary_cohort_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per patient and person, the seven primary flags over the two-year window."""
    return FunnelRun(spark, root).primary_flags()


def secondary_cohort_flags(spark: SparkSession, root: str) -> DataFrame:
    return FunnelRun(spark, root).secondary_flags()


def plan_attribution(spark: SparkSession, root: str) -> DataFrame:
    return FunnelRun(spark, root).attribution()


def dominant_plan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dominant_plans(t.claims, t.plans).select("patient_id", "plan_id", "method", "claims")


def opt_in_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return resolve_opt_in(t.opt_in_sheet, t.plan_crosswalk)


def dominant_coverage_status(spark: SparkSession, root: str) -> DataFrame:
    return dominant_coverage(Tables(spark, root).coverage_snapshots)


def patient_features(spark: SparkSession, root: str) -> DataFrame:
    return FunnelRun(spark, root).features()


def eligibility_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The whole monthly run; the persisted 36-column table is replaced as a whole."""
    return FunnelRun(spark, root).eligibility()


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    p = Tables(spark, root).patient_profile
    return p.select(
        "patient_id",
        "age",
        age_band(F.col("age")).alias("age_band"),
        F.coalesce("gender", F.lit(MISSING)).alias("gender"),
    )
