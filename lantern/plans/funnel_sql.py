"""Expected-result SQL for the funnel jobs, as plain SQL over the raw tables.

Each constant states what one job returns, written independently of the
DataFrame code; the tests run it on DuckDB over the same Parquet files and
compare results. The building blocks are CTE bodies shared by the larger
statements.
"""

_PREGNANCY = ", ".join(f"'O99.21{i}'" for i in range(6)) + ", " + ", ".join(
    f"'O99.84{i}'" for i in range(6)
)

DIABETES_TYPE_CASE = """
CASE
  WHEN strpos(upper(description), 'UNSPECIFIED TYPE') > 0 THEN 'OTHERS'
  WHEN strpos(upper(description), 'DIABETES') > 0 AND (
       strpos(upper(description), 'TYPE2') > 0 OR strpos(upper(description), 'TYPE 2 ') > 0
    OR strpos(upper(description), 'TYPE II ') > 0 OR strpos(upper(description), 'TYPEII ') > 0
    OR strpos(upper(description), 'TYPE||') > 0 OR strpos(upper(description), 'TYPE || ') > 0)
    THEN 'TYPE 2'
  WHEN strpos(upper(description), 'DIABETES') > 0 AND (
       strpos(upper(description), 'TYPE1') > 0 OR strpos(upper(description), 'TYPE 1 ') > 0
    OR strpos(upper(description), 'TYPE I ') > 0 OR strpos(upper(description), 'TYPEI') > 0
    OR strpos(upper(description), 'TYPE|') > 0 OR strpos(upper(description), 'TYPE | ') > 0)
    THEN 'TYPE 1'
  ELSE 'OTHERS'
END"""

DIABETES_TEXT_TYPES = f"""
SELECT DISTINCT code, description, {DIABETES_TYPE_CASE} AS type_flag
FROM code_master WHERE list_name = 'diabetes_dx'
"""

PRIMARY_CODE_SETS = f"""
SELECT 'rx_any' AS cohort, code FROM code_master WHERE list_name = 'obesity_drugs'
UNION SELECT 'rx_injectable', code FROM code_master
  WHERE list_name = 'obesity_drugs' AND brand IN ('ZELVORA', 'WENTARO', 'SAXILO')
UNION SELECT 'rx_target', code FROM code_master WHERE list_name = 'obesity_drugs' AND brand = 'ZELVORA'
UNION SELECT 'rx_pair', code FROM code_master
  WHERE list_name = 'obesity_drugs' AND brand IN ('WENTARO', 'SAXILO')
UNION SELECT 'rx_oral_brand', code FROM code_master
  WHERE list_name = 'obesity_drugs' AND brand NOT IN ('ZELVORA', 'WENTARO', 'SAXILO') AND is_branded = 'Y'
UNION SELECT 'rx_generic', code FROM code_master WHERE list_name = 'obesity_drugs' AND is_branded = 'N'
UNION SELECT 'rx_class', code FROM code_master WHERE list_name = 'diabetes_drugs' AND drug_class = 'GLP1'
UNION SELECT 'rx_t2d', code FROM code_master WHERE list_name = 'diabetes_drugs'
  AND patient_type = 'TYPE 2' AND drug_class NOT IN ('GLUCAGON_MKT', 'OTHERS')
UNION SELECT 'rx_brand_a', code FROM code_master WHERE list_name = 'diabetes_drugs' AND brand = 'MOUNTARA'
UNION SELECT 'rx_brand_b', code FROM code_master WHERE list_name = 'diabetes_drugs' AND brand = 'OZIRA'
UNION SELECT 'dx', code FROM code_master WHERE list_name = 'obesity_dx'
UNION SELECT 'dx', code FROM code_master WHERE list_name = 'diagnosis_dim' AND code IN ({_PREGNANCY})
UNION SELECT 'px', code FROM code_master WHERE list_name = 'obesity_px'
UNION SELECT 'dx_secondary', code FROM code_master
  WHERE list_name = 'diabetes_dx' AND {DIABETES_TYPE_CASE} = 'TYPE 2' AND code NOT LIKE 'O%'
"""

SECONDARY_CODE_SETS = f"""
SELECT DISTINCT cohort, code FROM (
  SELECT 'comorbid' AS cohort, code FROM code_master WHERE list_name IN ('DX_CV', 'DX_OSA', 'DX_HYP', 'DX_DYS')
  UNION ALL SELECT 'induced', code FROM code_master
    WHERE list_name = 'obesity_dx' AND code IN ('E66.1', 'E66.0', 'E66.9', 'E66.8', 'E66.09')
  UNION ALL SELECT 'severe', code FROM code_master WHERE list_name = 'obesity_dx' AND code IN ('E66.01', 'E66.2')
  UNION ALL SELECT 'overweight', code FROM code_master WHERE list_name = 'obesity_dx' AND code = 'E66'
  UNION ALL SELECT 'pediatric', code FROM code_master
    WHERE list_name = 'obesity_dx' AND code IN ('Z68.53', 'Z68.54')
  UNION ALL SELECT 'additional', code FROM code_master
    WHERE list_name = 'diagnosis_dim' AND code IN ({_PREGNANCY})
      AND code NOT IN (SELECT code FROM code_master WHERE list_name = 'obesity_dx' AND code IS NOT NULL)
) WHERE code IS NOT NULL
"""

WINDOW_EVENTS = """
SELECT c.patient_id, c.person_id, c.service_date, s.cohort
FROM claims c JOIN ({sets}) s ON c.code = s.code
WHERE c.service_date BETWEEN
      (SELECT max(service_date) FROM claims WHERE feed = 'rx_obesity') - INTERVAL 730 DAY
  AND (SELECT max(service_date) FROM claims WHERE feed = 'rx_obesity')
"""

PRIMARY_FLAGS = (
    "WITH ev AS ("
    + WINDOW_EVENTS.format(sets=PRIMARY_CODE_SETS)
    + """)
SELECT patient_id, person_id,
  max(CASE WHEN cohort = 'rx_injectable' THEN 1 ELSE 0 END)::INT AS rx_injectable,
  max(CASE WHEN cohort = 'rx_any' THEN 1 ELSE 0 END)::INT AS rx_any,
  max(CASE WHEN cohort = 'rx_target' THEN 1 ELSE 0 END)::INT AS rx_target,
  max(CASE WHEN cohort = 'dx' THEN 1 ELSE 0 END)::INT AS dx,
  max(CASE WHEN cohort = 'px' THEN 1 ELSE 0 END)::INT AS px,
  max(CASE WHEN cohort = 'rx_class' THEN 1 ELSE 0 END)::INT AS rx_class,
  max(CASE WHEN cohort = 'dx_secondary' THEN 1 ELSE 0 END)::INT AS dx_secondary
FROM ev
WHERE cohort IN ('rx_injectable', 'rx_any', 'rx_target', 'dx', 'px', 'rx_class', 'dx_secondary')
GROUP BY patient_id, person_id
"""
)

SECONDARY_FLAGS = (
    "WITH ev AS ("
    + WINDOW_EVENTS.format(sets=SECONDARY_CODE_SETS)
    + """)
SELECT patient_id,
  max(CASE WHEN cohort = 'pediatric' THEN 1 ELSE 0 END)::INT AS pediatric,
  max(CASE WHEN cohort = 'severe' THEN 1 ELSE 0 END)::INT AS severe,
  max(CASE WHEN cohort = 'overweight' THEN 1 ELSE 0 END)::INT AS overweight,
  max(CASE WHEN cohort = 'induced' THEN 1 ELSE 0 END)::INT AS induced,
  max(CASE WHEN cohort = 'comorbid' THEN 1 ELSE 0 END)::INT AS comorbid,
  max(CASE WHEN cohort = 'additional' THEN 1 ELSE 0 END)::INT AS additional
FROM ev GROUP BY patient_id
"""
)

DOMINANT_PLAN_BODY = """
SELECT patient_id, plan_id, method, claims FROM (
  SELECT patient_id, plan_id, method, claims,
    row_number() OVER (PARTITION BY patient_id
                       ORDER BY claims DESC, plan_id ASC NULLS LAST, method ASC NULLS LAST) AS rn
  FROM (
    SELECT c.patient_id, c.plan_id, p.payment_method AS method, count(DISTINCT c.claim_id) AS claims
    FROM {claims} c
    LEFT JOIN plans p ON p.plan_id = c.plan_id AND p.plan_table =
      CASE WHEN c.feed IN ('rx_obesity', 'rx_diabetes', 'mx_obesity') THEN 'obesity'
           WHEN c.feed = 'dx_diabetes' THEN 'diabetes' END
    WHERE c.service_date >= DATE '2022-01-01'
    GROUP BY 1, 2, 3
  )
) WHERE rn = 1
"""

DOMINANT_PLAN = DOMINANT_PLAN_BODY.format(claims="claims")

PLAN_ATTRIBUTION_CTE = (
    "flags AS ("
    + PRIMARY_FLAGS
    + """),
prof AS (
  SELECT lpad(patient_id, 15, '0') AS pkey,
         coalesce(frequent_plan_y0, frequent_plan_y1, frequent_plan_y2) AS recorded_plan
  FROM patient_profile WHERE length(patient_id) <= 15
),
guess AS ("""
    + DOMINANT_PLAN_BODY.format(
        claims="(SELECT * FROM claims WHERE patient_id IN (SELECT patient_id FROM flags))"
    )
    + """),
attributed AS (
  SELECT f.*, pr.recorded_plan, op.payment_method AS recorded_method,
         g.plan_id AS guessed_plan, g.method AS guessed_method,
         coalesce(pr.recorded_plan, g.plan_id) AS final_plan,
         coalesce(op.payment_method, g.method) AS final_method
  FROM flags f
  LEFT JOIN prof pr ON pr.pkey = CASE WHEN length(f.patient_id) <= 15 THEN lpad(f.patient_id, 15, '0') END
  LEFT JOIN (SELECT * FROM plans WHERE plan_table = 'obesity') op ON op.plan_id = pr.recorded_plan
  LEFT JOIN guess g ON g.patient_id = f.patient_id
)"""
)

PLAN_ATTRIBUTION = (
    "WITH "
    + PLAN_ATTRIBUTION_CTE
    + """
SELECT patient_id, person_id, recorded_plan, recorded_method, guessed_plan, guessed_method,
       final_plan, final_method FROM attributed
"""
)

OPT_IN_RESOLUTION_BODY = """
SELECT DISTINCT cw.plan_id,
  CASE WHEN cw.plan_id = '0000079811' THEN 'OPT-IN' ELSE s.final_opt_in END AS opt_in
FROM opt_in_sheet s
JOIN (SELECT plan_id,
        CASE WHEN relationship IN ('MANY CLAIMS PLANS TO MANY PAYER PLANS', 'ONE CLAIMS PLAN TO MANY PAYER PLANS')
             THEN plan_name ELSE org_name END AS name
      FROM plan_crosswalk) cw
  ON upper(s.final_plan_name) = upper(cw.name)
"""

OPT_IN_RESOLUTION = OPT_IN_RESOLUTION_BODY

DOMINANT_COVERAGE_BODY = """
SELECT brand, plan_id, status, lives FROM (
  SELECT brand, plan_id, status, lives,
         rank() OVER (PARTITION BY brand, plan_id ORDER BY lives DESC NULLS LAST) AS rk
  FROM (SELECT DISTINCT brand, plan_id, status, lives FROM coverage_snapshots
        WHERE month = (SELECT max(month) FROM coverage_snapshots)
          AND brand IN ('ZELVORA', 'WENTARO'))
) WHERE rk = 1 AND plan_id IS NOT NULL
"""

DOMINANT_COVERAGE = DOMINANT_COVERAGE_BODY

AGE_BAND_CASE = """
CASE WHEN age IS NULL OR age < 0 THEN '-'
     WHEN age < 13 THEN '0-12' WHEN age < 18 THEN '13-17' WHEN age < 26 THEN '18-25'
     WHEN age < 36 THEN '26-35' WHEN age < 46 THEN '36-45' WHEN age < 56 THEN '46-55'
     WHEN age < 66 THEN '56-65' ELSE '65+' END"""

AGE_BANDS = f"""
SELECT patient_id, age, {AGE_BAND_CASE} AS age_band, coalesce(gender, '-') AS gender
FROM patient_profile
"""

PATIENT_FEATURES_CTE = (
    PLAN_ATTRIBUTION_CTE
    + """,
cov AS ("""
    + DOMINANT_COVERAGE_BODY
    + """),
demo AS (SELECT DISTINCT lpad(patient_id, 15, '0') AS pkey, """
    + AGE_BAND_CASE
    + """ AS age_band, gender
         FROM patient_profile WHERE length(patient_id) <= 15),
bmi AS (SELECT DISTINCT lpad(patient_id, 15, '0') AS pkey, bmi_band
        FROM patient_profile WHERE length(patient_id) <= 15),
optin AS ("""
    + OPT_IN_RESOLUTION_BODY
    + """),
sec AS ("""
    + SECONDARY_FLAGS
    + """),
features AS (
  SELECT a.patient_id, a.person_id,
    coalesce(a.rx_injectable, 0)::INT AS rx_injectable, coalesce(a.rx_any, 0)::INT AS rx_any,
    coalesce(a.rx_target, 0)::INT AS rx_target, coalesce(a.dx, 0)::INT AS dx, coalesce(a.px, 0)::INT AS px,
    coalesce(a.rx_class, 0)::INT AS rx_class, coalesce(a.dx_secondary, 0)::INT AS dx_secondary,
    coalesce(a.recorded_plan, '-') AS recorded_plan, coalesce(a.recorded_method, '-') AS recorded_method,
    coalesce(a.guessed_method, '-') AS guessed_method, coalesce(a.final_method, '-') AS final_method,
    coalesce(a.final_plan, '-') AS final_plan,
    coalesce(za.status, '-') AS status_brand_a, coalesce(wb.status, '-') AS status_brand_b,
    coalesce(d.age_band, '-') AS age_band, coalesce(d.gender, '-') AS gender,
    coalesce(o.opt_in, '-') AS opt_in, coalesce(b.bmi_band, '-') AS bmi_band,
    coalesce(s.pediatric, 0)::INT AS pediatric, coalesce(s.severe, 0)::INT AS severe,
    coalesce(s.overweight, 0)::INT AS overweight, coalesce(s.induced, 0)::INT AS induced,
    coalesce(s.comorbid, 0)::INT AS comorbid, coalesce(s.additional, 0)::INT AS additional
  FROM attributed a
  LEFT JOIN (SELECT * FROM cov WHERE brand = 'ZELVORA') za ON za.plan_id = a.final_plan
  LEFT JOIN (SELECT * FROM cov WHERE brand = 'WENTARO') wb ON wb.plan_id = a.final_plan
  LEFT JOIN demo d ON d.pkey = CASE WHEN length(a.patient_id) <= 15 THEN lpad(a.patient_id, 15, '0') END
  LEFT JOIN bmi b ON b.pkey = CASE WHEN length(a.patient_id) <= 15 THEN lpad(a.patient_id, 15, '0') END
  LEFT JOIN optin o ON o.plan_id = a.final_plan
  LEFT JOIN sec s ON s.patient_id = a.patient_id
)"""
)

PATIENT_FEATURES = "WITH " + PATIENT_FEATURES_CTE + "\nSELECT * FROM features\n"

ELIGIBILITY_CTE = (
    PATIENT_FEATURES_CTE
    + """,
r1 AS (
  SELECT *,
    CASE WHEN dx = 1 AND bmi_band IN ('BMI 30-34.9', 'BMI 35-39.9', 'BMI 40+') THEN 1 ELSE 0 END AS high_bmi,
    CASE WHEN dx = 1 AND bmi_band = 'BMI 27-29.9' AND comorbid = 1 THEN 1 ELSE 0 END AS mid_bmi,
    CASE WHEN dx = 1 AND bmi_band IN ('-', 'Other or unspecified obesity')
              AND (overweight = 1 OR induced = 1) AND comorbid = 1 THEN 1 ELSE 0 END AS unspec_overweight,
    CASE WHEN additional = 1 AND comorbid = 1 THEN 1 ELSE 0 END AS additional_dx,
    CASE WHEN dx = 1 AND bmi_band IN ('-', 'Other or unspecified obesity') AND severe = 1
         THEN 1 ELSE 0 END AS unspec_severe,
    CASE WHEN dx = 1 AND bmi_band IN ('-', 'Other or unspecified obesity') AND pediatric = 1
         THEN 1 ELSE 0 END AS unspec_pediatric
  FROM features
),
r2 AS (
  SELECT *,
    CASE WHEN unspec_pediatric = 1 AND mid_bmi = 0 AND unspec_overweight = 0 AND unspec_severe = 0
         THEN 1 ELSE 0 END AS pediatric_only,
    (high_bmi + mid_bmi + unspec_overweight + additional_dx + unspec_severe > 0) AS any_rule
  FROM r1
),
r3 AS (
  SELECT *,
    CASE WHEN any_rule AND pediatric_only = 0 AND age_band NOT IN ('0-12', '13-17') THEN 1 ELSE 0 END
      AS adult_eligible,
    CASE WHEN any_rule AND unspec_pediatric = 0 THEN 1 ELSE 0 END AS final_eligible
  FROM r2
),
eligibility AS (
  SELECT * EXCLUDE (any_rule, final_eligible),
    CASE WHEN adult_eligible = 1 AND rx_class = 0 THEN 1 ELSE 0 END AS work_eligible,
    final_eligible
  FROM r3
)"""
)

ELIGIBILITY_FUNNEL = (
    "WITH "
    + ELIGIBILITY_CTE
    + """
SELECT patient_id, person_id, rx_injectable, rx_any, rx_target, dx, px, rx_class, dx_secondary,
  recorded_plan, recorded_method, guessed_method, final_method, final_plan, status_brand_a,
  status_brand_b, age_band, gender, opt_in, bmi_band, pediatric, severe, overweight, induced,
  comorbid, additional, high_bmi::INT AS high_bmi, mid_bmi::INT AS mid_bmi,
  unspec_overweight::INT AS unspec_overweight, additional_dx::INT AS additional_dx,
  unspec_severe::INT AS unspec_severe, unspec_pediatric::INT AS unspec_pediatric,
  pediatric_only::INT AS pediatric_only, adult_eligible::INT AS adult_eligible,
  work_eligible::INT AS work_eligible, final_eligible::INT AS final_eligible
FROM eligibility
"""
)
