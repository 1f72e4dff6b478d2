-- KPI row per location over the cleaned raw readings.
WITH typed AS (SELECT location_id, batch_id, fetched_at, CAST(strptime(time, '%Y-%m-%d') AS DATE) AS forecast_date,
    CASE WHEN regexp_full_match(trim(temperature_2m_max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_max) AS DOUBLE) END AS temperature_max,
    CASE WHEN regexp_full_match(trim(temperature_2m_min), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_min) AS DOUBLE) END AS temperature_min,
    CASE WHEN regexp_full_match(trim(precipitation_probability_max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(precipitation_probability_max) AS DOUBLE) END AS precipitation_probability,
    CASE WHEN regexp_full_match(trim(precipitation_sum), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(precipitation_sum) AS DOUBLE) END AS precipitation_total
  FROM raw_readings),
meds AS (SELECT location_id, batch_id, fetched_at, CASE WHEN len(lmax) > 0 THEN (lmax[(len(lmax) + 1) // 2] + lmax[len(lmax) // 2 + 1]) / 2 END AS median_max, CASE WHEN len(lmin) > 0 THEN (lmin[(len(lmin) + 1) // 2] + lmin[len(lmin) // 2 + 1]) / 2 END AS median_min FROM (
    SELECT location_id, batch_id, fetched_at,
      list_sort(list(temperature_max) FILTER (WHERE temperature_max IS NOT NULL)) AS lmax,
      list_sort(list(temperature_min) FILTER (WHERE temperature_min IS NOT NULL)) AS lmin
    FROM typed GROUP BY location_id, batch_id, fetched_at)),
imputed AS (SELECT location_id, batch_id, fetched_at, forecast_date,
    coalesce(temperature_max, median_max) AS temperature_max, coalesce(temperature_min, median_min) AS temperature_min,
    coalesce(precipitation_probability, 0.0) AS precipitation_probability, coalesce(precipitation_total, 0.0) AS precipitation_total
  FROM typed LEFT JOIN meds USING (location_id, batch_id, fetched_at)),
rounded AS (SELECT location_id, batch_id, fetched_at, forecast_date, (round_even((temperature_max) * 100, 0) / 100 + 0.0) AS temperature_max,
    (round_even((temperature_min) * 100, 0) / 100 + 0.0) AS temperature_min, (round_even((precipitation_probability) * 100, 0) / 100 + 0.0) AS precipitation_probability,
    (round_even((precipitation_total) * 100, 0) / 100 + 0.0) AS precipitation_total FROM imputed),
cleaned AS (SELECT location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total,
    (round_even((temperature_max - temperature_min) * 100, 0) / 100 + 0.0) AS temp_range,
    CASE WHEN precipitation_probability >= 60 THEN 'Rainy' WHEN temperature_max >= 80 THEN 'Hot'
         WHEN temperature_max <= 32 THEN 'Freezing' ELSE 'Mild' END AS weather_category,
    batch_id, fetched_at
  FROM rounded)
, m AS (SELECT location_id,
    sum(CAST(round_even(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)) AS ps, count(CAST(round_even(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)) AS pn,
    sum(CAST(round_even(CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END * 100, 0) AS BIGINT)) AS rs, count(CAST(round_even(CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END * 100, 0) AS BIGINT)) AS rn
  FROM cleaned GROUP BY location_id),
e AS (SELECT location_id,
    (round_even((max(CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END)) * 10, 0) / 10 + 0.0) AS peak_temp,
    (round_even((min(CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END)) * 10, 0) / 10 + 0.0) AS lowest_temp,
    count(*) FILTER (WHERE weather_category = 'Hot') AS hot_days,
    count(*) FILTER (WHERE weather_category = 'Rainy') AS rainy_days,
    count(*) FILTER (WHERE weather_category = 'Mild') AS mild_days,
    min(forecast_date) AS first_date, max(forecast_date) AS last_date
  FROM cleaned GROUP BY location_id)
SELECT e.location_id, peak_temp, lowest_temp,
  CASE WHEN pn > 0 THEN CAST(((((ps) - (((ps) % (pn)) + (pn)) % (pn)) // (pn)) + CASE WHEN 2 * ((((ps) % (pn)) + (pn)) % (pn)) > (pn) THEN 1 WHEN 2 * ((((ps) % (pn)) + (pn)) % (pn)) < (pn) THEN 0 ELSE ((((((ps) - (((ps) % (pn)) + (pn)) % (pn)) // (pn))) % 2) + 2) % 2 END) AS DOUBLE) / 100 + 0.0 END AS avg_precip,
  CASE WHEN rn > 0 THEN CAST(((((rs) - (((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) // (10 * rn)) + CASE WHEN 2 * ((((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) > (10 * rn) THEN 1 WHEN 2 * ((((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) < (10 * rn) THEN 0 ELSE ((((((rs) - (((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) // (10 * rn))) % 2) + 2) % 2 END) AS DOUBLE) / 10 + 0.0 END AS avg_temp_range,
  hot_days, rainy_days, mild_days, first_date, last_date
FROM e JOIN m USING (location_id)
