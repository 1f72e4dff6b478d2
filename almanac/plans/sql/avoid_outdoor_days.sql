-- avoid_outdoor rule: first matching dates in date order and the match count.
SELECT location_id, 'avoid_outdoor' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 2), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Low outdoor score, plan something indoors: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 2), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CAST(greatest(0, least(100, round_even(100 - CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END * 0.6
      + CASE WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < 45 THEN -30 WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 92 THEN -20
             WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END >= 65 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END <= 85 THEN 10 ELSE 0 END, 0))) AS INTEGER) < 40 GROUP BY location_id
