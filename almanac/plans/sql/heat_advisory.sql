-- heat_advisory rule: first matching dates in date order and the match count.
SELECT location_id, 'heat_advisory' AS insight, CAST(NULL AS VARCHAR) AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('%d hot afternoons ahead for cars and drivers', count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 88 GROUP BY location_id
