-- KPI cards and category days per location and calendar month.
WITH m AS (SELECT location_id, CAST(date_trunc('month', forecast_date) AS DATE) AS month, count(*) AS days,
    (round_even((max(CASE WHEN CAST(temperature_max AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_max END)) * 10, 0) / 10 + 0.0) AS peak_temp,
    (round_even((min(CASE WHEN CAST(temperature_min AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temperature_min END)) * 10, 0) / 10 + 0.0) AS lowest_temp,
    sum(CAST(round_even(CASE WHEN CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)) AS ps, count(CAST(round_even(CASE WHEN CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)) AS pn,
    sum(CAST(round_even(CASE WHEN CAST(temp_range AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temp_range END * 100, 0) AS BIGINT)) AS rs, count(CAST(round_even(CASE WHEN CAST(temp_range AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE temp_range END * 100, 0) AS BIGINT)) AS rn,
    count(*) FILTER (WHERE weather_category = 'Hot') AS hot_days,
    count(*) FILTER (WHERE weather_category = 'Rainy') AS rainy_days,
    count(*) FILTER (WHERE weather_category = 'Mild') AS mild_days,
    count(*) FILTER (WHERE weather_category = 'Freezing') AS freezing_days
  FROM weather_data GROUP BY location_id, CAST(date_trunc('month', forecast_date) AS DATE))
SELECT location_id, month, days, peak_temp, lowest_temp,
  CASE WHEN pn > 0 THEN CAST(((((ps) - (((ps) % (pn)) + (pn)) % (pn)) // (pn)) + CASE WHEN 2 * ((((ps) % (pn)) + (pn)) % (pn)) > (pn) THEN 1 WHEN 2 * ((((ps) % (pn)) + (pn)) % (pn)) < (pn) THEN 0 ELSE ((((((ps) - (((ps) % (pn)) + (pn)) % (pn)) // (pn))) % 2) + 2) % 2 END) AS DOUBLE) / 100 + 0.0 END AS avg_precip,
  CASE WHEN rn > 0 THEN CAST(((((rs) - (((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) // (10 * rn)) + CASE WHEN 2 * ((((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) > (10 * rn) THEN 1 WHEN 2 * ((((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) < (10 * rn) THEN 0 ELSE ((((((rs) - (((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) // (10 * rn))) % 2) + 2) % 2 END) AS DOUBLE) / 10 + 0.0 END AS avg_temp_range,
  hot_days, rainy_days, mild_days, freezing_days
FROM m
