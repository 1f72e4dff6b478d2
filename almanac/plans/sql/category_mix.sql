-- Days per location and stored category, share of the location's days and rank.
WITH c AS (SELECT location_id, weather_category, count(*) AS days FROM weather_data GROUP BY ALL)
SELECT location_id, weather_category, days,
  days / sum(days) OVER (PARTITION BY location_id) AS share,
  CAST(sum(days) OVER (PARTITION BY location_id) AS BIGINT) AS total_days,
  CAST(row_number() OVER (PARTITION BY location_id ORDER BY days DESC, weather_category ASC NULLS FIRST) AS INTEGER) AS rank
FROM c
