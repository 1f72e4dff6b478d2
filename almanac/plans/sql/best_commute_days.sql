-- best_commute rule: first matching dates in date order and the match count.
SELECT location_id, 'best_commute' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Dry and not too hot for driving to work: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END < 20 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < 90 GROUP BY location_id
