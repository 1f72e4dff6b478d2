-- Traffic panel: the four traffic rules in order, numbered per location.
SELECT location_id, CAST(row_number() OVER (PARTITION BY location_id ORDER BY o) AS INTEGER) AS position, insight, dates, amount, message
FROM (SELECT *, 1 AS o FROM (SELECT location_id, 'traffic_risk' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Rain likely on the roads: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END >= 50 GROUP BY location_id)
UNION ALL
SELECT *, 2 AS o FROM (SELECT location_id, 'best_commute' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Dry and not too hot for driving to work: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END < 20 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < 90 GROUP BY location_id)
UNION ALL
SELECT *, 3 AS o FROM (SELECT location_id, 'wet_roads' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Measurable rain, longer braking distance: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END > 0.1 GROUP BY location_id)
UNION ALL
SELECT *, 4 AS o FROM (SELECT location_id, 'heat_advisory' AS insight, CAST(NULL AS VARCHAR) AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('%d hot afternoons ahead for cars and drivers', count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 88 GROUP BY location_id))
