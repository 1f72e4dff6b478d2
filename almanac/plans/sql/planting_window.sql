-- planting_window rule: first matching dates in date order and the match count.
SELECT location_id, 'planting_window' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 4), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Mild and mostly dry, fit for sowing: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 4), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END >= 50 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END <= 85 AND CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END < 40 GROUP BY location_id
