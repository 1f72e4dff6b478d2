-- Dates at positions 0, n div 2 and n - 1 of each location's series.
WITH s AS (SELECT location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total, temp_range, weather_category,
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
