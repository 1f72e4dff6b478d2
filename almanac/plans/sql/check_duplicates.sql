-- Rows on dates stored more than once, per location.
WITH d AS (SELECT location_id, forecast_date, count(*) AS c FROM weather_data GROUP BY ALL)
SELECT location_id, CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS observed,
  count(*) FILTER (WHERE c > 1) AS repeated_dates, coalesce(sum(c) FILTER (WHERE c > 1), 0) = 0 AS passed
FROM d GROUP BY location_id
