"""Each job against its expected-result SQL on DuckDB, over the sample tables."""

import os

import oracle
import pytest

from lantern.plans import catalog_jobs, catalog_reports, claims_completion, eligibility_history, funnel, funnel_reports, therapy
from lantern.plans import catalog_sql as cs
from lantern.plans import eligibility_history_sql as hs
from lantern.plans import funnel_reports_sql as frs
from lantern.plans import funnel_sql as fs
from lantern.plans import therapy_sql as ts
from lantern.streaming import claims_stream, cohort_history
from lantern.streaming import streaming_sql as ss

CASES = [
    (funnel.build_code_sets, fs.PRIMARY_CODE_SETS),
    (funnel.secondary_code_sets_job, fs.SECONDARY_CODE_SETS),
    (funnel.classify_diabetes_text, fs.DIABETES_TEXT_TYPES),
    (funnel.primary_cohort_flags, fs.PRIMARY_FLAGS),
    (funnel.secondary_cohort_flags, fs.SECONDARY_FLAGS),
    (funnel.plan_attribution, fs.PLAN_ATTRIBUTION),
    (funnel.dominant_plan, fs.DOMINANT_PLAN),
    (funnel.opt_in_resolution, fs.OPT_IN_RESOLUTION),
    (funnel.dominant_coverage_status, fs.DOMINANT_COVERAGE),
    (funnel.age_bands, fs.AGE_BANDS),
    (funnel.eligibility_funnel, fs.ELIGIBILITY_FUNNEL),
    (funnel_reports.flag_cohorts, frs.FLAGGED_COHORT_EVENTS),
    (funnel_reports.cohort_sizes, frs.COHORT_SIZES),
    (funnel_reports.rolling_cohort_counts, frs.ROLLING_COHORT_COUNTS),
    (funnel_reports.funnel_stage_counts, frs.FUNNEL_STAGE_COUNTS),
    (funnel_reports.eligibility_summary, frs.ELIGIBILITY_SUMMARY),
    (funnel_reports.plan_mix, frs.PLAN_MIX),
    (funnel_reports.profile_conflicts, frs.PROFILE_CONFLICTS),
    (funnel_reports.profile_match, frs.PROFILE_MATCH),
    (funnel_reports.near_miss_codes, frs.NEAR_MISS_CODES),
    (funnel_reports.orphan_claim_plans, frs.ORPHAN_CLAIM_PLANS),
    (funnel_reports.late_claims, frs.LATE_CLAIMS),
    (funnel_reports.cross_feed_claims, frs.CROSS_FEED_CLAIMS),
    (funnel_reports.coverage_trend, frs.COVERAGE_TREND),
    (funnel_reports.coverage_status_changes, frs.COVERAGE_STATUS_CHANGES),
    (funnel_reports.plan_switchers, frs.PLAN_SWITCHERS),
    (funnel_reports.unmatched_opt_in_names, frs.UNMATCHED_OPT_IN_NAMES),
    (eligibility_history.eligibility_gaps, hs.ELIGIBILITY_GAPS),
    (therapy.therapy_episodes, ts.THERAPY_EPISODES),
    (therapy.therapy_persistence, ts.THERAPY_PERSISTENCE),
    (therapy.treatment_pathways, ts.TREATMENT_PATHWAYS),
    (claims_completion.claims_completion, ts.CLAIMS_COMPLETION),
    (catalog_jobs.flat_catalog, cs.FLAT_CATALOG),
    (catalog_jobs.first_hit_genres, cs.FIRST_HIT_GENRES),
    (catalog_reports.null_profile, cs.NULL_COUNTS_PER_COLUMN),
    (funnel_reports.approx_top_codes, frs.TOP_CODES_PER_FEED),
    (catalog_reports.value_frequencies, cs.VALUE_FREQUENCIES),
    (catalog_reports.numeric_summary, cs.NUMERIC_SUMMARY),
    (catalog_reports.text_summary, cs.TEXT_SUMMARY),
    (catalog_reports.genre_vocabulary, cs.GENRE_VOCABULARY),
    (catalog_reports.flat_head_tail, cs.FLAT_HEAD_TAIL),
    (catalog_reports.flat_row_slice, cs.FLAT_ROW_SLICE),
    (claims_stream.claims_ingest, ss.CLEAN_CLAIMS),
    (claims_stream.streaming_monthly_counts, ss.MONTHLY_CLAIM_VOLUME),
    (claims_stream.streaming_cohort_flags, ss.ALL_TIME_COHORT_EVENTS),
    (claims_stream.metadata_upsert, ss.LATEST_METADATA),
    (cohort_history.cohort_history_upsert, ss.PATIENT_COHORT_HISTORY),
]


def _roots(data_dir):
    out = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_dir, job, sql):
    for root in _roots(data_dir):
        got = oracle.rows_of_spark(job(spark, root))
        want = oracle.rows_of_sql(oracle.duck(root), sql)
        assert got == want, f"{root}: {oracle.diff(got, want)}"
