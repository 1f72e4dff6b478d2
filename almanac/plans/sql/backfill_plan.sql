-- Runs of days missing from the stored history, by the first source that has them.
WITH valid AS (SELECT * FROM forecast_payloads WHERE (CASE WHEN status IS NULL THEN 'no_response'
    WHEN status <> 200 THEN 'http_error'
    WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
    WHEN json_type(body, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
    WHEN json_type(body, '$.daily.time') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.temperature_2m_max') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.temperature_2m_min') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.precipitation_sum') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.precipitation_probability_max') IS DISTINCT FROM 'ARRAY' THEN 'missing_array'
    WHEN json_array_length(body, '$.daily.temperature_2m_max') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.temperature_2m_min') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.precipitation_sum') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.precipitation_probability_max') <> json_array_length(body, '$.daily.time') THEN 'length_mismatch' END) IS NULL),
missing AS (SELECT location_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT location_id, min(forecast_date) AS lo, max(forecast_date) AS hi FROM weather_data GROUP BY ALL)
  EXCEPT SELECT location_id, forecast_date FROM weather_data),
landed AS (SELECT location_id, CAST(time AS DATE) AS day FROM raw_readings
  UNION SELECT location_id, TRY_CAST(unnest(CAST(json_extract(body, '$.daily.time') AS VARCHAR[])) AS DATE) FROM valid),
copied AS (SELECT DISTINCT location_id, TRY_CAST(substr(forecast_date, 1, 10) AS DATE) AS day FROM weather_backup
  WHERE temperature_max BETWEEN -30 AND 120 AND temperature_min BETWEEN -30 AND 120 AND precipitation_probability BETWEEN 0 AND 100
    AND precipitation_total >= 0 AND NOT isnan(precipitation_total) AND weather_category IS NOT NULL),
sourced AS (SELECT m.location_id, m.day, CASE WHEN l.day IS NOT NULL THEN 'landed' WHEN c.day IS NOT NULL THEN 'backup' ELSE 'request' END AS source
  FROM missing m LEFT JOIN landed l USING (location_id, day) LEFT JOIN copied c USING (location_id, day)),
marked AS (SELECT *, lag(day) OVER w IS DISTINCT FROM day - 1 OR lag(source) OVER w <> source AS opens
  FROM sourced WINDOW w AS (PARTITION BY location_id ORDER BY day)),
runs AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_id ORDER BY day) AS run FROM marked)
SELECT location_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days, source
FROM runs GROUP BY location_id, run, source
