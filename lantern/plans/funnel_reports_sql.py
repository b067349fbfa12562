"""Expected-result SQL for the funnel reports, run by the tests on DuckDB."""

from lantern.plans.funnel_sql import (
    AGE_BAND_CASE,
    ELIGIBILITY_FUNNEL,
    PRIMARY_CODE_SETS,
    SECONDARY_CODE_SETS,
    WINDOW_EVENTS,
)

FLAGGED_COHORT_EVENTS = (
    "WITH ev AS (" + WINDOW_EVENTS.format(sets=PRIMARY_CODE_SETS) + """)
SELECT patient_id, person_id, cohort, count(*) AS events, min(service_date) AS first_date,
       max(service_date) AS last_date
FROM ev GROUP BY 1, 2, 3
"""
)

COHORT_SIZES = (
    "WITH ev AS ("
    + WINDOW_EVENTS.format(sets=PRIMARY_CODE_SETS + " UNION " + SECONDARY_CODE_SETS)
    + """)
SELECT cohort, count(DISTINCT patient_id) AS patients, count(*) AS claim_lines FROM ev GROUP BY 1
"""
)

ROLLING_COHORT_COUNTS = f"""
WITH sets AS ({PRIMARY_CODE_SETS}),
ev AS (
  SELECT DISTINCT c.patient_id, s.cohort, c.service_date FROM claims c JOIN sets s ON c.code = s.code
  WHERE s.cohort IN ('rx_injectable', 'rx_any', 'rx_target', 'dx', 'px', 'rx_class', 'dx_secondary')
    AND c.service_date IS NOT NULL
),
anchors AS (
  SELECT last_day(m)::DATE AS anchor FROM (
    SELECT unnest(generate_series(date_trunc('month', min(service_date)),
                                  date_trunc('month', max(service_date)), INTERVAL 1 MONTH)) AS m
    FROM claims) 
  WHERE last_day(m) BETWEEN (SELECT min(service_date) FROM claims) AND (SELECT max(service_date) FROM claims)
)
SELECT a.anchor, e.cohort, count(DISTINCT e.patient_id) AS patients
FROM anchors a JOIN ev e ON e.service_date BETWEEN a.anchor - INTERVAL 730 DAY AND a.anchor
GROUP BY 1, 2
"""

_ELIG = "(" + ELIGIBILITY_FUNNEL + ")"

FUNNEL_STAGE_COUNTS = f"""
WITH e AS {_ELIG},
stages AS (
  SELECT 'flagged' AS stage, patient_id FROM e
  UNION ALL SELECT 'dx', patient_id FROM e WHERE dx = 1
  UNION ALL SELECT 'any_rule', patient_id FROM e
    WHERE high_bmi = 1 OR mid_bmi = 1 OR unspec_overweight = 1 OR additional_dx = 1 OR unspec_severe = 1
  UNION ALL SELECT 'final_eligible', patient_id FROM e WHERE final_eligible = 1
  UNION ALL SELECT 'adult_eligible', patient_id FROM e WHERE adult_eligible = 1
  UNION ALL SELECT 'work_eligible', patient_id FROM e WHERE work_eligible = 1
  UNION ALL SELECT 'has_plan', patient_id FROM e WHERE final_plan <> '-'
  UNION ALL SELECT 'opted_in', patient_id FROM e WHERE opt_in = 'OPT-IN' AND final_eligible = 1
),
names AS (SELECT unnest(['flagged', 'dx', 'any_rule', 'final_eligible', 'adult_eligible',
                         'work_eligible', 'has_plan', 'opted_in']) AS stage)
SELECT n.stage, count(DISTINCT s.patient_id) AS patients
FROM names n LEFT JOIN stages s ON s.stage = n.stage GROUP BY 1
"""

ELIGIBILITY_SUMMARY = f"""
WITH e AS {_ELIG}
SELECT age_band, gender, final_method, count(*) AS rows, count(DISTINCT patient_id) AS patients,
  count(DISTINCT CASE WHEN final_eligible = 1 THEN patient_id END) AS eligible,
  count(DISTINCT CASE WHEN work_eligible = 1 THEN patient_id END) AS work_eligible
FROM e GROUP BY 1, 2, 3
"""

PLAN_MIX = f"""
WITH e AS {_ELIG}
SELECT final_plan, final_method, status_brand_a, count(DISTINCT patient_id) AS patients,
  count(DISTINCT CASE WHEN final_eligible = 1 THEN patient_id END) AS eligible
FROM e GROUP BY 1, 2, 3
"""

PROFILE_CONFLICTS = f"""
WITH k AS (
  SELECT lpad(patient_id, 15, '0') AS patient_key, {AGE_BAND_CASE} AS age_band, gender, bmi_band
  FROM patient_profile WHERE length(patient_id) <= 15
)
SELECT * FROM (
  SELECT patient_key, count(*) AS rows,
    count(DISTINCT age_band) + max(CASE WHEN age_band IS NULL THEN 1 ELSE 0 END) AS age_bands,
    count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS genders,
    count(DISTINCT bmi_band) + max(CASE WHEN bmi_band IS NULL THEN 1 ELSE 0 END) AS bmi_bands
  FROM k GROUP BY 1
) WHERE rows >= 2 AND (age_bands > 1 OR genders > 1 OR bmi_bands > 1)
"""

PROFILE_MATCH = """
SELECT c.patient_id, count(p.patient_id) AS profile_rows, count(DISTINCT p.age) AS distinct_ages
FROM (SELECT DISTINCT patient_id FROM claims) c
LEFT JOIN patient_profile p
  ON length(p.patient_id) <= 15 AND length(c.patient_id) <= 15
 AND lpad(p.patient_id, 15, '0') = lpad(c.patient_id, 15, '0')
GROUP BY 1
"""

NEAR_MISS_CODES = f"""
WITH sets AS (SELECT DISTINCT code FROM ({PRIMARY_CODE_SETS} UNION {SECONDARY_CODE_SETS}) WHERE code IS NOT NULL),
lines AS (SELECT code, count(*) AS lines FROM claims WHERE code IS NOT NULL GROUP BY 1)
SELECT l.code, min(s.code) AS matched_code, l.lines
FROM lines l JOIN sets s ON upper(trim(l.code, ' ')) = upper(trim(s.code, ' '))
WHERE l.code NOT IN (SELECT code FROM sets)
GROUP BY l.code, l.lines
"""

ORPHAN_CLAIM_PLANS = """
SELECT plan_id, count(*) AS lines, count(DISTINCT patient_id) AS patients
FROM claims WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM plans)
GROUP BY 1
"""

LATE_CLAIMS = """
SELECT feed, date_trunc('month', service_date)::DATE AS service_month, count(*) AS lines,
  count(*) FILTER (WHERE (CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - service_date) > 30) AS late_lines,
  max(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - service_date)::INT AS max_lag_days
FROM claims WHERE service_date IS NOT NULL GROUP BY 1, 2
"""

CROSS_FEED_CLAIMS = """
SELECT claim_id, list_sort(list_distinct(list(feed))) AS feeds, count(*) AS lines
FROM claims GROUP BY 1 HAVING count(DISTINCT feed) >= 2
"""

COVERAGE_TREND = """
SELECT month, brand, status, sum(lives)::BIGINT AS lives, count(DISTINCT plan_id) AS plans
FROM coverage_snapshots GROUP BY 1, 2, 3
"""

COVERAGE_STATUS_CHANGES = """
WITH d AS (SELECT DISTINCT plan_id, brand, month, status, lives FROM coverage_snapshots WHERE plan_id IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY plan_id, brand, month ORDER BY lives DESC NULLS LAST) AS rk FROM d),
m AS (SELECT plan_id, brand, month, string_agg(DISTINCT status, '|' ORDER BY status) AS status
      FROM r WHERE rk = 1 GROUP BY 1, 2, 3),
p AS (SELECT *, lag(month) OVER (PARTITION BY plan_id, brand ORDER BY month) AS prev_month,
             lag(status) OVER (PARTITION BY plan_id, brand ORDER BY month) AS prev_status FROM m)
SELECT plan_id, brand, month, status, prev_month, prev_status FROM p
WHERE prev_month IS NOT NULL AND status <> prev_status
"""

PLAN_SWITCHERS = """
WITH c AS (
  SELECT c.patient_id, year(c.service_date)::INT AS year, c.plan_id, p.payment_method AS method,
         count(DISTINCT c.claim_id) AS claims
  FROM claims c
  LEFT JOIN plans p ON p.plan_id = c.plan_id AND p.plan_table =
    CASE WHEN c.feed IN ('rx_obesity', 'rx_diabetes', 'mx_obesity') THEN 'obesity'
         WHEN c.feed = 'dx_diabetes' THEN 'diabetes' END
  WHERE c.service_date IS NOT NULL GROUP BY 1, 2, 3, 4
),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, year
      ORDER BY claims DESC, plan_id ASC NULLS LAST, method ASC NULLS LAST) AS rn FROM c) WHERE rn = 1
),
p AS (SELECT patient_id, year, plan_id, lag(year) OVER (PARTITION BY patient_id ORDER BY year) AS prev_year,
             lag(plan_id) OVER (PARTITION BY patient_id ORDER BY year) AS prev_plan FROM top)
SELECT * FROM p WHERE prev_year IS NOT NULL AND plan_id IS DISTINCT FROM prev_plan
"""

UNMATCHED_OPT_IN_NAMES = """
WITH cw AS (
  SELECT CASE WHEN relationship IN ('MANY CLAIMS PLANS TO MANY PAYER PLANS', 'ONE CLAIMS PLAN TO MANY PAYER PLANS')
              THEN plan_name ELSE org_name END AS name FROM plan_crosswalk
)
SELECT DISTINCT final_plan_name AS plan_name, final_opt_in AS opt_in,
  coalesce(upper(trim(final_plan_name, ' ')) IN (SELECT upper(trim(name, ' ')) FROM cw WHERE name IS NOT NULL), false)
    AS near_match
FROM opt_in_sheet
WHERE final_plan_name IS NULL
   OR upper(final_plan_name) NOT IN (SELECT upper(name) FROM cw WHERE name IS NOT NULL)
"""

TOP_CODES_PER_FEED = """
SELECT feed, rank::INT AS rank, code, lines_est FROM (
  SELECT feed, code, count(*) AS lines_est,
         row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, code) AS rank
  FROM claims WHERE code IS NOT NULL GROUP BY feed, code
) WHERE rank <= 20
"""
