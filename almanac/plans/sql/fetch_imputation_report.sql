-- Missing cells and fill medians per raw fetch.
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
    FROM typed GROUP BY location_id, batch_id, fetched_at))
SELECT t.location_id, t.batch_id, t.fetched_at, count(*) AS rows,
  count(*) FILTER (WHERE temperature_max IS NULL) AS missing_max,
  count(*) FILTER (WHERE temperature_min IS NULL) AS missing_min,
  count(*) FILTER (WHERE precipitation_total IS NULL) AS missing_total,
  count(*) FILTER (WHERE precipitation_probability IS NULL) AS missing_probability,
  any_value(median_max) AS median_max, any_value(median_min) AS median_min,
  CAST(CASE WHEN any_value(median_max) IS NULL THEN count(*) FILTER (WHERE temperature_max IS NULL) ELSE 0 END
     + CASE WHEN any_value(median_min) IS NULL THEN count(*) FILTER (WHERE temperature_min IS NULL) ELSE 0 END AS BIGINT) AS unfilled
FROM typed t JOIN meds m USING (location_id, batch_id, fetched_at)
GROUP BY t.location_id, t.batch_id, t.fetched_at
