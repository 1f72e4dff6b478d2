-- Mean errors of forecasts against what was observed later, by place and days ahead.
WITH typed AS (SELECT location_id, batch_id, fetched_at, CAST(strptime(time, '%Y-%m-%d') AS DATE) AS forecast_date,
    CAST(strptime(time, '%Y-%m-%d') AS DATE) - CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS days_ahead,
    CASE WHEN regexp_full_match(trim(temperature_2m_max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_max) AS DOUBLE) END AS hi,
    CASE WHEN regexp_full_match(trim(temperature_2m_min), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_min) AS DOUBLE) END AS lo,
    CASE WHEN regexp_full_match(trim(precipitation_probability_max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(precipitation_probability_max) AS DOUBLE) END AS prob,
    CASE WHEN regexp_full_match(trim(precipitation_sum), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(precipitation_sum) AS DOUBLE) END AS total
  FROM raw_readings),
fetched AS (SELECT location_id, batch_id, fetched_at, forecast_date, days_ahead,
    max(hi) AS hi, max(lo) AS lo, max(prob) AS prob, max(total) AS total FROM typed GROUP BY ALL),
highs AS (SELECT location_id, forecast_date, hi AS seen FROM fetched WHERE days_ahead <= -2 AND hi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_at DESC, batch_id DESC) = 1),
lows AS (SELECT location_id, forecast_date, lo AS seen FROM fetched WHERE days_ahead <= -2 AND lo IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_at DESC, batch_id DESC) = 1),
totals AS (SELECT location_id, forecast_date, total AS seen FROM fetched WHERE days_ahead <= -2 AND total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date ORDER BY fetched_at DESC, batch_id DESC) = 1)
SELECT f.location_id, CAST(days_ahead AS INTEGER) AS days_ahead, count(abs(hi - highs.seen)) AS forecasts,
  avg(abs(hi - highs.seen)) AS error_max, avg(abs(lo - lows.seen)) AS error_min,
  avg(pow(prob / 100 - CASE WHEN totals.seen > 0 THEN 1 WHEN totals.seen <= 0 THEN 0 END, 2)) AS rain_score
FROM fetched f LEFT JOIN highs USING (location_id, forecast_date) LEFT JOIN lows USING (location_id, forecast_date)
  LEFT JOIN totals USING (location_id, forecast_date)
WHERE days_ahead >= 1 GROUP BY f.location_id, days_ahead HAVING count(abs(hi - highs.seen)) > 0
