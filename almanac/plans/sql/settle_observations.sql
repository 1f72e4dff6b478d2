-- The stored table with the dates that a later fetch observed taken from that fetch.
WITH typed AS (SELECT location_id, batch_id, fetched_at, CAST(strptime(time, '%Y-%m-%d') AS DATE) AS forecast_date,
    CAST(strptime(time, '%Y-%m-%d') AS DATE) - CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS days_ahead,
    CASE WHEN regexp_full_match(trim(temperature_2m_max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_max) AS DOUBLE) END AS hi,
    CASE WHEN regexp_full_match(trim(temperature_2m_min), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_min) AS DOUBLE) END AS lo,
    CASE WHEN regexp_full_match(trim(precipitation_probability_max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(precipitation_probability_max) AS DOUBLE) END AS prob,
    CASE WHEN regexp_full_match(trim(precipitation_sum), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(precipitation_sum) AS DOUBLE) END AS total
  FROM raw_readings),
rounded AS (SELECT location_id, batch_id, fetched_at, forecast_date, (round_even((hi) * 100, 0) / 100 + 0.0) AS temperature_max, (round_even((lo) * 100, 0) / 100 + 0.0) AS temperature_min,
    (round_even((prob) * 100, 0) / 100 + 0.0) AS precipitation_probability, (round_even((total) * 100, 0) / 100 + 0.0) AS precipitation_total
  FROM typed WHERE days_ahead <= -2 AND hi IS NOT NULL AND lo IS NOT NULL AND prob IS NOT NULL AND total IS NOT NULL),
observed AS (SELECT *, (round_even((temperature_max - temperature_min) * 100, 0) / 100 + 0.0) AS temp_range,
    CASE WHEN precipitation_probability >= 60 THEN 'Rainy' WHEN temperature_max >= 80 THEN 'Hot'
         WHEN temperature_max <= 32 THEN 'Freezing' ELSE 'Mild' END AS weather_category FROM rounded
  QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_at DESC, batch_id DESC,
    temperature_max DESC, temperature_min DESC, precipitation_probability DESC, precipitation_total DESC) = 1)
SELECT location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total, temp_range, weather_category, 'observed' AS source FROM observed
UNION ALL SELECT location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total, temp_range, weather_category, 'stored' FROM weather_data w
WHERE NOT EXISTS (SELECT 1 FROM observed o WHERE o.location_id = w.location_id AND o.forecast_date = w.forecast_date)
