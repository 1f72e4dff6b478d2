-- Outdoor score of every stored row.
SELECT location_id, forecast_date, temperature_max, precipitation_probability, CAST(greatest(0, least(100, round_even(100 - CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END * 0.6
      + CASE WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < 45 THEN -30 WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 92 THEN -20
             WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END >= 65 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END <= 85 THEN 10 ELSE 0 END, 0))) AS INTEGER) AS score
FROM weather_data
