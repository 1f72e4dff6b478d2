-- Raw readings renamed and typed; junk text is missing.
SELECT location_id, batch_id, fetched_at, CAST(strptime(time, '%Y-%m-%d') AS DATE) AS forecast_date,
    CASE WHEN regexp_full_match(trim(temperature_2m_max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_max) AS DOUBLE) END AS temperature_max,
    CASE WHEN regexp_full_match(trim(temperature_2m_min), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(temperature_2m_min) AS DOUBLE) END AS temperature_min,
    CASE WHEN regexp_full_match(trim(precipitation_probability_max), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(precipitation_probability_max) AS DOUBLE) END AS precipitation_probability,
    CASE WHEN regexp_full_match(trim(precipitation_sum), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN CAST(trim(precipitation_sum) AS DOUBLE) END AS precipitation_total
  FROM raw_readings
