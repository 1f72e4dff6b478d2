-- The newest forecast of each coming day, less the mean error of past forecasts as many days ahead.
WITH valid AS (SELECT * FROM forecast_payloads WHERE (CASE WHEN status IS NULL THEN 'no_response'
    WHEN status <> 200 THEN 'http_error'
    WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
    WHEN json_type(body, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'no_daily'
    WHEN json_type(body, '$.daily.time') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.temperature_2m_max') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.temperature_2m_min') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.precipitation_sum') IS DISTINCT FROM 'ARRAY' OR json_type(body, '$.daily.precipitation_probability_max') IS DISTINCT FROM 'ARRAY' THEN 'missing_array'
    WHEN json_array_length(body, '$.daily.temperature_2m_max') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.temperature_2m_min') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.precipitation_sum') <> json_array_length(body, '$.daily.time') OR json_array_length(body, '$.daily.precipitation_probability_max') <> json_array_length(body, '$.daily.time') THEN 'length_mismatch' END) IS NULL),
typed AS (SELECT location_id, batch_id, fetched_at, CAST(time AS DATE) AS day, CAST(time AS DATE) - CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS ahead,
    max(CASE WHEN regexp_full_match(trim(temperature_2m_max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_max) AS DOUBLE) END) AS hi,
    max(CASE WHEN regexp_full_match(trim(temperature_2m_min), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_min) AS DOUBLE) END) AS lo
  FROM raw_readings GROUP BY ALL),
seen AS (SELECT location_id, day, arg_max(hi, (fetched_at, batch_id)) FILTER (hi IS NOT NULL) AS seen_hi,
    arg_max(lo, (fetched_at, batch_id)) FILTER (lo IS NOT NULL) AS seen_lo FROM typed WHERE ahead <= -2 GROUP BY ALL),
bias AS (SELECT location_id, ahead, avg(hi - seen_hi) AS bias_hi, avg(lo - seen_lo) AS bias_lo
  FROM typed JOIN seen USING (location_id, day) WHERE ahead >= 1 GROUP BY ALL),
landed AS (SELECT location_id, payload_id, fetched_at, unnest(CAST(json_extract(body, '$.daily.time') AS VARCHAR[])) AS time,
    unnest(CAST(json_extract(body, '$.daily.temperature_2m_max') AS VARCHAR[])) AS hi, unnest(CAST(json_extract(body, '$.daily.temperature_2m_min') AS VARCHAR[])) AS lo FROM valid),
coming AS (SELECT location_id, payload_id, fetched_at, CAST(time AS DATE) AS day,
    max(CASE WHEN regexp_full_match(trim(hi), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(hi) AS DOUBLE) END) AS hi,
    max(CASE WHEN regexp_full_match(trim(lo), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(lo) AS DOUBLE) END) AS lo
  FROM landed GROUP BY ALL HAVING hi IS NOT NULL AND lo IS NOT NULL),
last AS (SELECT location_id, CAST(max(fetched_at) AT TIME ZONE 'UTC' AS DATE) AS last_day FROM valid GROUP BY ALL),
newest AS (SELECT *, day - CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS ahead FROM coming JOIN last USING (location_id) WHERE day > last_day
  QUALIFY row_number() OVER (PARTITION BY location_id, day ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT location_id, day AS forecast_date, CAST(ahead AS INTEGER) AS days_ahead, hi AS forecast_max, hi - coalesce(bias_hi, 0) AS corrected_max,
  lo AS forecast_min, lo - coalesce(bias_lo, 0) AS corrected_min
FROM newest LEFT JOIN bias USING (location_id, ahead)
