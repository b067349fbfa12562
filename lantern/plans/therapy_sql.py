"""Expected-result SQL for the therapy jobs, counted day by day, and for the completion of claims."""

_FILLS = """
fills AS (
  SELECT DISTINCT patient_id, brand, claim_id, service_date, days_supply
  FROM claims JOIN (SELECT DISTINCT code, brand FROM code_master WHERE list_name = 'obesity_drugs' AND brand IS NOT NULL) USING (code)
  WHERE service_date IS NOT NULL AND days_supply >= 1
),
covered AS (
  SELECT DISTINCT patient_id, brand, service_date + CAST(unnest(range(days_supply)) AS INTEGER) AS day FROM fills
),
marked AS (
  SELECT *, day - lag(day) OVER (PARTITION BY patient_id, brand ORDER BY day) AS step FROM covered
),
numbered AS (
  SELECT *, count(*) FILTER (step IS NULL OR step > 31) OVER (PARTITION BY patient_id, brand ORDER BY day) AS episode FROM marked
),
episodes AS (
  SELECT patient_id, brand, episode, min(day) AS start_date, max(day) AS end_date, count(*) AS covered_days
  FROM numbered GROUP BY ALL
)"""

THERAPY_EPISODES = f"""
WITH {_FILLS}
SELECT patient_id, brand, start_date, end_date, covered_days, count(DISTINCT claim_id) AS fills
FROM episodes JOIN fills USING (patient_id, brand)
WHERE service_date BETWEEN start_date AND end_date
GROUP BY ALL
"""

THERAPY_PERSISTENCE = f"""
WITH {_FILLS},
firsts AS (
  SELECT brand, end_date - start_date + 1 AS days, end_date < (SELECT max(service_date) FROM fills) - 30 AS over
  FROM episodes WHERE episode = 1
),
steps AS (
  SELECT brand, days, count(*) FILTER (over) AS ended,
         (SELECT count(*) FROM firsts o WHERE o.brand = f.brand AND o.days >= f.days) AS at_risk
  FROM firsts f GROUP BY brand, days
)
SELECT brand, days, at_risk, ended,
       (SELECT product(1 - o.ended / o.at_risk) FROM steps o WHERE o.brand = s.brand AND o.days <= s.days) AS persistence
FROM steps s WHERE ended > 0
"""

TREATMENT_PATHWAYS = f"""
WITH {_FILLS},
days AS (
  SELECT patient_id, start_date, string_agg(brand, '+' ORDER BY brand) AS brands
  FROM episodes WHERE episode = 1 GROUP BY ALL
),
pathways AS (SELECT patient_id, string_agg(brands, ' > ' ORDER BY start_date) AS pathway FROM days GROUP BY ALL)
SELECT pathway, count(*) AS patients FROM pathways GROUP BY ALL
"""

CLAIMS_COMPLETION = """
WITH seen AS (
  SELECT feed, year(service_date) * 12 + month(service_date) AS m, claim_id, min(loaded_at) AS loaded
  FROM claims WHERE service_date IS NOT NULL GROUP BY ALL
),
delays AS (SELECT feed, m, year(loaded) * 12 + month(loaded) - m AS d FROM seen),
months AS (SELECT DISTINCT feed, m, (SELECT max(m) FROM seen) - m AS age FROM seen),
c AS (
  SELECT feed, m, age, unnest(range(age + 1)) AS d FROM months
),
counted AS (SELECT *, (SELECT count(*) FROM delays x WHERE x.feed = c.feed AND x.m = c.m AND x.d <= c.d) AS n FROM c),
growth AS (
  SELECT a.feed, a.d, CASE WHEN sum(a.n) = 0 THEN 1 ELSE sum(b.n) / sum(a.n) END AS g
  FROM counted a JOIN counted b ON a.feed = b.feed AND a.m = b.m AND b.d = a.d + 1 GROUP BY ALL
),
expected AS (
  SELECT feed, m, n AS arrived, n * coalesce((SELECT product(g) FROM growth x WHERE x.feed = o.feed AND x.d >= o.age), 1) AS expected
  FROM counted o WHERE d = age AND n > 0
)
SELECT feed, make_date((m - 1) // 12, (m - 1) % 12 + 1, 1), arrived, expected, arrived / expected FROM expected
"""
