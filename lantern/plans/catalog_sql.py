"""Expected-result SQL for catalog jobs whose inputs DuckDB can read directly, run by the tests."""

FLAT_CATALOG_BODY = r"""
SELECT source_row,
  lower(regexp_replace(movie_title, '[\s\x{00A0}]+$', '')) AS movie_title,
  coalesce(lower(director_name), 'unknown') AS director_name,
  coalesce(lower(actor_1_name), 'unknown') AS actor_1_name,
  coalesce(lower(actor_2_name), 'unknown') AS actor_2_name,
  coalesce(lower(actor_3_name), 'unknown') AS actor_3_name,
  replace(lower(genres), '|', ' ') AS genres,
  CAST(title_year AS INTEGER) AS title_year
FROM flat_films
WHERE country IN ('USA', 'UK') AND NOT isnan(title_year) AND title_year > 1970
  AND NOT isnan(duration) AND duration >= 74
"""

FLAT_CATALOG = FLAT_CATALOG_BODY

VALUE_FREQUENCIES = """
SELECT 'flat_films' AS table_name, 'country' AS column_name, country AS value, count(*) AS n FROM flat_films GROUP BY 3
UNION ALL
SELECT 'flat_films', 'title_year',
  CASE WHEN title_year IS NULL OR isnan(title_year) THEN NULL ELSE CAST(CAST(title_year AS BIGINT) AS VARCHAR) END,
  count(*) FROM flat_films GROUP BY 3
UNION ALL
SELECT 'flat_films', 'language', language, count(*) FROM flat_films GROUP BY 3
UNION ALL
SELECT 'film_metadata', 'original_language', original_language, count(*) FROM film_metadata GROUP BY 3
"""

_NUMERIC = [
    ("flat_films", "duration"), ("flat_films", "title_year"), ("flat_films", "imdb_score"),
    ("film_metadata", "runtime"), ("film_metadata", "vote_average"),
]

NUMERIC_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n, avg({c}) AS mean,
  CASE WHEN count(*) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min,
  quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
  max({c}) AS max
FROM {t} WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE)"""
    for t, c in _NUMERIC
)

_TEXT = ["id", "title", "original_language", "release_date", "genres", "production_countries", "overview"]

TEXT_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM film_metadata) AS n,
  (SELECT count(DISTINCT {c}) FROM film_metadata) AS n_distinct,
  (SELECT {c} FROM film_metadata WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM film_metadata WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"""
    for c in _TEXT
)

GENRE_VOCABULARY = f"""
WITH flat AS ({FLAT_CATALOG_BODY}),
pieces AS (
  SELECT source_row, (g.i - 1)::INT AS pos, g.token
  FROM flat, LATERAL (SELECT unnest(string_split(genres, ' ')) AS token,
                             generate_subscripts(string_split(genres, ' '), 1) AS i) g
),
firsts AS (SELECT token, min(source_row) AS first_row FROM pieces GROUP BY token),
pos AS (SELECT p.token, f.first_row, min(p.pos) AS first_pos FROM pieces p
        JOIN firsts f ON f.token = p.token AND f.first_row = p.source_row GROUP BY 1, 2)
SELECT token, (row_number() OVER (ORDER BY first_row, first_pos) - 1)::INT AS ord, first_row, first_pos
FROM pos
"""

FLAT_HEAD_TAIL = f"""
WITH flat AS (SELECT *, row_number() OVER (ORDER BY source_row) - 1 AS pos,
                     count(*) OVER () AS total FROM ({FLAT_CATALOG_BODY}))
SELECT 'head' AS part, pos, source_row, movie_title, title_year FROM flat WHERE pos < 5
UNION ALL
SELECT 'tail', pos, source_row, movie_title, title_year FROM flat WHERE pos >= total - 5
"""

FLAT_ROW_SLICE = f"""
SELECT pos, source_row, movie_title FROM (
  SELECT row_number() OVER (ORDER BY source_row) - 1 AS pos, source_row, movie_title FROM ({FLAT_CATALOG_BODY})
) WHERE pos >= 100 AND pos < 200
"""

FIRST_HIT_GENRES = """
WITH best AS (
  SELECT query, film_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY query
      ORDER BY hit_rank, film_id, body IS NULL, fetched_at DESC NULLS LAST, body) AS rn FROM film_lookups)
  WHERE rn = 1
),
g AS (
  SELECT query, film_id, body,
    CAST(json_extract(body, '$.genres') AS STRUCT(id BIGINT, name VARCHAR)[]) AS recs
  FROM best
)
SELECT query, film_id,
  CASE WHEN recs IS NULL OR len(recs) = 0 THEN NULL
       ELSE array_to_string(list_transform(list_filter(recs, lambda r: r.name IS DISTINCT FROM 'TV Movie'),
                            lambda r: CASE WHEN r.name = 'Science Fiction' THEN 'Sci-Fi' ELSE r.name END), ' ')
  END AS genres
FROM g
"""

# Columns of the catalog sources; double columns also count NaN as missing.
_SOURCE_COLUMNS = {
    "flat_films": [('source_row', False), ('movie_title', False), ('director_name', False), ('actor_1_name', False), ('actor_2_name', False), ('actor_3_name', False), ('country', False), ('genres', False), ('title_year', True), ('duration', True), ('language', False), ('imdb_score', True), ('num_voted_users', False)],
    "film_metadata": [('source_row', False), ('id', False), ('title', False), ('original_language', False), ('release_date', False), ('runtime', True), ('genres', False), ('production_countries', False), ('overview', False), ('vote_average', True)],
    "film_credits": [('source_row', False), ('id', False), ('cast', False), ('crew', False)],
    "film_pages": [('page_id', False), ('year', False), ('html', False)],
    "film_lookups": [('query', False), ('hit_rank', False), ('film_id', False), ('fetched_at', False), ('body', False)],
}

NULL_COUNTS_PER_COLUMN = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  count(*) FILTER (WHERE "{c}" IS NULL{' OR isnan("' + c + '")' if is_double else ''}) AS nulls, count(*) AS rows
FROM {t}"""
    for t, columns in _SOURCE_COLUMNS.items()
    for c, is_double in columns
)
