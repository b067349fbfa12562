"""Expected-result SQL for the streaming and incremental jobs: the batch result each must equal."""

from lantern.plans.funnel_sql import PRIMARY_CODE_SETS

CLEAN_CLAIMS = """
SELECT DISTINCT claim_id, claim_line, feed, patient_id, person_id, plan_id, code, service_date,
  days_supply, quantity, loaded_at, date_trunc('month', service_date)::DATE AS service_month
FROM claims
WHERE service_date IS NOT NULL AND code IS NOT NULL AND patient_id IS NOT NULL
  AND regexp_full_match(patient_id, '[0-9]{1,15}')
"""

MONTHLY_CLAIM_VOLUME = """
SELECT date_trunc('month', service_date)::DATE AS service_month, feed, count(*) AS lines,
  count(DISTINCT claim_id) AS claims, count(DISTINCT patient_id) AS patients
FROM claims WHERE service_date IS NOT NULL GROUP BY 1, 2
"""

ALL_TIME_COHORT_EVENTS = f"""
SELECT c.patient_id, c.person_id, s.cohort, count(*) AS events, min(c.service_date) AS first_date,
  max(c.service_date) AS last_date
FROM claims c JOIN ({PRIMARY_CODE_SETS}) s ON c.code = s.code
GROUP BY 1, 2, 3
"""

PATIENT_COHORT_HISTORY = f"""
SELECT c.patient_id, s.cohort, count(*) AS events, min(c.service_date) AS first_date,
  max(c.service_date) AS last_date, max(c.loaded_at) AS last_loaded_at
FROM claims c JOIN ({PRIMARY_CODE_SETS}) s ON c.code = s.code
GROUP BY 1, 2
"""

LATEST_METADATA = """
SELECT m.id, m.source_row, m.title, m.original_language, m.release_date, m.runtime, m.genres,
  m.production_countries, m.overview, m.vote_average, v.versions
FROM film_metadata m
JOIN (SELECT id, max(source_row) AS source_row, count(*) AS versions FROM film_metadata GROUP BY id) v
  ON v.id = m.id AND v.source_row = m.source_row
"""
