"""Expected-result SQL for the records that keep patients from being eligible."""

from lantern.plans.funnel_sql import ELIGIBILITY_CTE

ELIGIBILITY_GAPS = (
    "WITH "
    + ELIGIBILITY_CTE
    + """,
turned_down AS (
  SELECT dx, comorbid, bmi_band, patient_id, overweight, induced, severe, pediatric, additional FROM eligibility
  WHERE patient_id NOT IN (SELECT patient_id FROM eligibility WHERE final_eligible = 1)
),
supplied AS (
  SELECT 'dx' AS fact, * REPLACE (1 AS dx) FROM turned_down WHERE dx = 0
  UNION ALL SELECT 'comorbid', * REPLACE (1 AS comorbid) FROM turned_down WHERE comorbid = 0
  UNION ALL SELECT 'bmi_band', * REPLACE ('BMI 30-34.9' AS bmi_band) FROM turned_down
    WHERE bmi_band IN ('-', 'Other or unspecified obesity')
)
SELECT DISTINCT patient_id, fact FROM supplied
WHERE CASE
  WHEN dx = 0 THEN additional = 1 AND comorbid = 1
  WHEN bmi_band IN ('BMI 30-34.9', 'BMI 35-39.9', 'BMI 40+') THEN true
  WHEN bmi_band = 'BMI 27-29.9' THEN comorbid = 1
  WHEN bmi_band IN ('-', 'Other or unspecified obesity')
    THEN pediatric = 0 AND (severe = 1 OR comorbid = 1 AND (overweight = 1 OR induced = 1 OR additional = 1))
  ELSE additional = 1 AND comorbid = 1
END
"""
)
