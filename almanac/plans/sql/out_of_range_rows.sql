-- Rows failing a range check, with which one.
SELECT location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total, temp_range, weather_category, (coalesce(CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < -30 OR CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 120, false) OR coalesce(CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END < -30 OR CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END > 120, false)) AS temperature_bad, (coalesce(CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END < 0 OR CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END > 100, false) OR coalesce(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END < 0, false)) AS precipitation_bad
FROM weather_data WHERE (coalesce(CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < -30 OR CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 120, false) OR coalesce(CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END < -30 OR CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END > 120, false)) OR (coalesce(CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END < 0 OR CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END > 100, false) OR coalesce(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END < 0, false))
