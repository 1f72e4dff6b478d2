-- Dashboard header per location: KPI cards, span label, today's category, slider marks.
SELECT k.location_id, k.peak_temp, k.lowest_temp, k.avg_precip, k.hot_days, k.rainy_days, k.mild_days, k.span_label,
  t.category AS today_category, m.first_date AS mark_first, m.middle_date AS mark_middle, m.last_date AS mark_last
FROM (WITH m AS (SELECT location_id,
    sum(CAST(round_even(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)) AS ps, count(CAST(round_even(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)) AS pn,
    sum(CAST(round_even(CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END * 100, 0) AS BIGINT)) AS rs, count(CAST(round_even(CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END * 100, 0) AS BIGINT)) AS rn
  FROM weather_data GROUP BY location_id),
e AS (SELECT location_id,
    (round_even((max(CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END)) * 10, 0) / 10 + 0.0) AS peak_temp,
    (round_even((min(CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END)) * 10, 0) / 10 + 0.0) AS lowest_temp,
    count(*) FILTER (WHERE weather_category = 'Hot') AS hot_days,
    count(*) FILTER (WHERE weather_category = 'Rainy') AS rainy_days,
    count(*) FILTER (WHERE weather_category = 'Mild') AS mild_days,
    min(forecast_date) AS first_date, max(forecast_date) AS last_date
  FROM weather_data GROUP BY location_id)
SELECT e.location_id, peak_temp, lowest_temp,
  CASE WHEN pn > 0 THEN CAST(((((ps) - (((ps) % (pn)) + (pn)) % (pn)) // (pn)) + CASE WHEN 2 * ((((ps) % (pn)) + (pn)) % (pn)) > (pn) THEN 1 WHEN 2 * ((((ps) % (pn)) + (pn)) % (pn)) < (pn) THEN 0 ELSE ((((((ps) - (((ps) % (pn)) + (pn)) % (pn)) // (pn))) % 2) + 2) % 2 END) AS DOUBLE) / 100 + 0.0 END AS avg_precip,
  CASE WHEN rn > 0 THEN CAST(((((rs) - (((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) // (10 * rn)) + CASE WHEN 2 * ((((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) > (10 * rn) THEN 1 WHEN 2 * ((((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) < (10 * rn) THEN 0 ELSE ((((((rs) - (((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) // (10 * rn))) % 2) + 2) % 2 END) AS DOUBLE) / 10 + 0.0 END AS avg_temp_range,
  hot_days, rainy_days, mild_days, first_date, last_date,
  strftime(first_date, '%b %d') || ' - ' || strftime(last_date, '%b %d, %Y') AS span_label
FROM e JOIN m USING (location_id)
) k JOIN (WITH t AS (SELECT location_id, weather_category,
    row_number() OVER (PARTITION BY location_id ORDER BY forecast_date NULLS FIRST,
    CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END NULLS FIRST, coalesce((CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END NULLS FIRST, coalesce((CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END NULLS FIRST, coalesce((CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END NULLS FIRST, coalesce((CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END NULLS FIRST, coalesce((CAST(temp_range AS VARCHAR) IN ('nan', '-nan')), false),
    weather_category NULLS FIRST) AS rn
  FROM weather_data WHERE forecast_date = DATE '2026-11-20'),
l AS (SELECT DISTINCT location_id FROM weather_data)
SELECT l.location_id, coalesce(t.weather_category, 'Mild') AS category, t.location_id IS NOT NULL AS has_row
FROM l LEFT JOIN (SELECT * FROM t WHERE rn = 1) t USING (location_id)
) t USING (location_id) JOIN (WITH s AS (SELECT location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total, temp_range, weather_category,
  CAST(row_number() OVER (PARTITION BY location_id ORDER BY forecast_date NULLS FIRST,
    CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END NULLS FIRST, coalesce((CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END NULLS FIRST, coalesce((CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END NULLS FIRST, coalesce((CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END NULLS FIRST, coalesce((CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END NULLS FIRST, coalesce((CAST(temp_range AS VARCHAR) IN ('nan', '-nan')), false),
    weather_category NULLS FIRST) - 1 AS INTEGER) AS position
FROM weather_data
),
n AS (SELECT location_id, count(*) AS rows FROM weather_data GROUP BY location_id),
m AS (SELECT s.location_id, n.rows,
    max(forecast_date) FILTER (WHERE position = 0) AS first_date,
    max(forecast_date) FILTER (WHERE position = n.rows // 2) AS middle_date,
    max(forecast_date) FILTER (WHERE position = n.rows - 1) AS last_date
  FROM s JOIN n USING (location_id) GROUP BY s.location_id, n.rows)
SELECT location_id, rows, first_date, middle_date, last_date,
  strftime(first_date, '%b %d') || ', ' || strftime(middle_date, '%b %d') || ', ' || strftime(last_date, '%b %d') AS labels
FROM m
) m USING (location_id)
