-- Missing (NULL or NaN) cells per location and column.
WITH m AS (SELECT location_id, 'location_id' AS column_name, count(*) FILTER (WHERE location_id IS NULL) AS missing FROM weather_data GROUP BY location_id
UNION ALL SELECT location_id, 'forecast_date' AS column_name, count(*) FILTER (WHERE forecast_date IS NULL) AS missing FROM weather_data GROUP BY location_id
UNION ALL SELECT location_id, 'temperature_max' AS column_name, count(*) FILTER (WHERE temperature_max IS NULL OR (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan'))) AS missing FROM weather_data GROUP BY location_id
UNION ALL SELECT location_id, 'temperature_min' AS column_name, count(*) FILTER (WHERE temperature_min IS NULL OR (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan'))) AS missing FROM weather_data GROUP BY location_id
UNION ALL SELECT location_id, 'precipitation_probability' AS column_name, count(*) FILTER (WHERE precipitation_probability IS NULL OR (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan'))) AS missing FROM weather_data GROUP BY location_id
UNION ALL SELECT location_id, 'precipitation_total' AS column_name, count(*) FILTER (WHERE precipitation_total IS NULL OR (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan'))) AS missing FROM weather_data GROUP BY location_id
UNION ALL SELECT location_id, 'temp_range' AS column_name, count(*) FILTER (WHERE temp_range IS NULL OR (CAST(temp_range AS VARCHAR) IN ('nan', '-nan'))) AS missing FROM weather_data GROUP BY location_id
UNION ALL SELECT location_id, 'weather_category' AS column_name, count(*) FILTER (WHERE weather_category IS NULL) AS missing FROM weather_data GROUP BY location_id)
SELECT location_id, column_name, missing, max(missing) OVER (PARTITION BY location_id) = 0 AS location_passed FROM m
