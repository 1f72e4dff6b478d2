-- Stored days with more than half an inch of precipitation.
SELECT location_id, forecast_date, precipitation_total FROM weather_data WHERE CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END > 0.5
