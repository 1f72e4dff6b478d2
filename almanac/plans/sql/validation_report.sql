-- The six checks per location with the overall verdict.
SELECT location_id, CAST(check_no AS INTEGER) AS check_no, "check", passed, CAST(observed AS BIGINT) AS observed, all_passed, detail FROM (WITH a AS (SELECT location_id, count(*) AS r, CAST(sum(CASE WHEN location_id IS NULL THEN 1 ELSE 0 END + CASE WHEN forecast_date IS NULL THEN 1 ELSE 0 END + CASE WHEN temperature_max IS NULL OR (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END + CASE WHEN temperature_min IS NULL OR (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END + CASE WHEN precipitation_probability IS NULL OR (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END + CASE WHEN precipitation_total IS NULL OR (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END + CASE WHEN temp_range IS NULL OR (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN 1 ELSE 0 END + CASE WHEN weather_category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nulls,
    count(*) FILTER (WHERE coalesce(CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < -30 OR CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 120, false) OR coalesce(CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END < -30 OR CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END > 120, false)) AS t, count(*) FILTER (WHERE coalesce(CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END < 0 OR CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END > 100, false) OR coalesce(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END < 0, false)) AS p FROM weather_data GROUP BY location_id),
d AS (SELECT location_id, CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS dups
  FROM (SELECT location_id, forecast_date, count(*) AS c FROM weather_data GROUP BY ALL) GROUP BY location_id),
j AS (SELECT *, (r >= 28 AND nulls = 0 AND dups = 0 AND t = 0 AND p = 0) AS ok FROM a JOIN d USING (location_id))
SELECT location_id, 1 AS check_no, 'row_count' AS "check", r >= 28 AS passed, r AS observed, ok AS all_passed,
  printf('%d rows, expected at least 28', r) AS detail FROM j
UNION ALL SELECT location_id, 2, 'nulls', nulls = 0, nulls, ok, printf('%d missing cells', nulls) FROM j
UNION ALL SELECT location_id, 3, 'duplicates', dups = 0, dups, ok, printf('%d rows on repeated dates', dups) FROM j
UNION ALL SELECT location_id, 4, 'temperature_range', t = 0, t, ok, printf('%d rows outside -30.0..120.0 F', t) FROM j
UNION ALL SELECT location_id, 5, 'precipitation_range', p = 0, p, ok, printf('%d rows with probability outside 0..100 or a negative total', p) FROM j
UNION ALL SELECT location_id, 6, 'schema', true, 0, ok, 'missing: none' FROM j)
