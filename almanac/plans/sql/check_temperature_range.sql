-- Rows with a temperature outside -30..120 per location.
SELECT location_id, count(*) FILTER (WHERE coalesce(CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < -30 OR CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 120, false) OR coalesce(CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END < -30 OR CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END > 120, false)) AS observed, count(*) FILTER (WHERE coalesce(CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < -30 OR CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 120, false) OR coalesce(CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END < -30 OR CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END > 120, false)) = 0 AS passed
FROM weather_data GROUP BY location_id
