-- Every frost date, or one no_frost row.
SELECT l.location_id, coalesce(f.insight, 'no_frost') AS insight, f.dates, coalesce(f.amount, 0.0) AS amount,
  coalesce(f.message, 'All nights stay at or above freezing') AS message
FROM (SELECT DISTINCT location_id FROM weather_data) l LEFT JOIN (SELECT location_id, 'frost_risk' AS insight, array_to_string(list_transform(list(forecast_date ORDER BY forecast_date), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Nights below freezing: %s; %d in all', array_to_string(list_transform(list(forecast_date ORDER BY forecast_date), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END < 32 GROUP BY location_id) f USING (location_id)
