-- Per location-date in both the stored table and its backup: largest value changes and category disagreement.
WITH b AS (SELECT location_id, CAST(strptime(substr(forecast_date, 1, 10), '%Y-%m-%d') AS DATE) AS forecast_date,
    temperature_max, temperature_min, CAST(precipitation_probability AS DOUBLE) AS precipitation_probability,
    precipitation_total, weather_category FROM weather_backup),
s AS (SELECT location_id, forecast_date, count(*) AS s_rows, min(CASE WHEN CAST(temperature_max AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_max END) AS s_lo_max, max(CASE WHEN CAST(temperature_max AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_max END) AS s_hi_max, min(CASE WHEN CAST(temperature_min AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_min END) AS s_lo_min, max(CASE WHEN CAST(temperature_min AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_min END) AS s_hi_min, min(CASE WHEN CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_probability END) AS s_lo_probability, max(CASE WHEN CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_probability END) AS s_hi_probability, min(CASE WHEN CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_total END) AS s_lo_total, max(CASE WHEN CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_total END) AS s_hi_total, min(weather_category) AS s_lo_cat, max(weather_category) AS s_hi_cat FROM weather_data GROUP BY location_id, forecast_date),
bb AS (SELECT location_id, forecast_date, count(*) AS b_rows, min(CASE WHEN CAST(temperature_max AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_max END) AS b_lo_max, max(CASE WHEN CAST(temperature_max AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_max END) AS b_hi_max, min(CASE WHEN CAST(temperature_min AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_min END) AS b_lo_min, max(CASE WHEN CAST(temperature_min AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_min END) AS b_hi_min, min(CASE WHEN CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_probability END) AS b_lo_probability, max(CASE WHEN CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_probability END) AS b_hi_probability, min(CASE WHEN CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_total END) AS b_lo_total, max(CASE WHEN CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_total END) AS b_hi_total, min(weather_category) AS b_lo_cat, max(weather_category) AS b_hi_cat FROM b GROUP BY location_id, forecast_date)
SELECT location_id, forecast_date, s_rows AS stored_rows, b_rows AS backup_rows,
  greatest(s_hi_max - b_lo_max, b_hi_max - s_lo_max) AS max_change_max, greatest(s_hi_min - b_lo_min, b_hi_min - s_lo_min) AS max_change_min, greatest(s_hi_probability - b_lo_probability, b_hi_probability - s_lo_probability) AS max_change_probability, greatest(s_hi_total - b_lo_total, b_hi_total - s_lo_total) AS max_change_total,
  NOT coalesce(s_lo_cat = s_hi_cat AND b_lo_cat = b_hi_cat AND s_lo_cat = b_lo_cat, false) AS category_differs
FROM s JOIN bb USING (location_id, forecast_date)
