-- Agriculture panel: frost (or none), rainfall advice, planting window.
SELECT location_id, CAST(position AS INTEGER) AS position, insight, dates, amount, message FROM (SELECT location_id, 1 AS position, insight, dates, amount, message FROM (SELECT l.location_id, coalesce(f.insight, 'no_frost') AS insight, f.dates, coalesce(f.amount, 0.0) AS amount,
  coalesce(f.message, 'All nights stay at or above freezing') AS message
FROM (SELECT DISTINCT location_id FROM weather_data) l LEFT JOIN (SELECT location_id, 'frost_risk' AS insight, array_to_string(list_transform(list(forecast_date ORDER BY forecast_date), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Nights below freezing: %s; %d in all', array_to_string(list_transform(list(forecast_date ORDER BY forecast_date), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END < 32 GROUP BY location_id) f USING (location_id))
UNION ALL SELECT location_id, 2, insight, dates, amount, message FROM (SELECT location_id, CASE WHEN amt > 1.0 THEN 'good_rainfall' ELSE 'irrigate' END AS insight,
  CAST(NULL AS VARCHAR) AS dates, amt AS amount,
  CASE WHEN amt > 1.0 THEN printf('Rain supplies %.2f inches over the period', amt)
       ELSE printf('Only %.2f inches of rain over the period; fields need water', amt) END AS message
FROM (SELECT location_id, CAST(coalesce(sum(CAST(round_even(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 + 0.0 AS amt
      FROM weather_data GROUP BY location_id))
UNION ALL SELECT location_id, 3, insight, dates, amount, message FROM (SELECT location_id, 'planting_window' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 4), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Mild and mostly dry, fit for sowing: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 4), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END >= 50 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END <= 85 AND CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END < 40 GROUP BY location_id))
