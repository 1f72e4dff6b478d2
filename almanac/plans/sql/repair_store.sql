-- One good row per place and date, from the stored table or else from its backup.
WITH both_copies AS (SELECT location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total, temp_range, weather_category, 'stored' AS source, 1 AS rank FROM weather_data
  UNION ALL SELECT location_id, TRY_CAST(substr(forecast_date, 1, 10) AS DATE), temperature_max, temperature_min,
    CAST(precipitation_probability AS DOUBLE), precipitation_total, (round_even((temperature_max - temperature_min) * 100, 0) / 100 + 0.0), weather_category, 'backup', 2
  FROM weather_backup)
SELECT location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total, temp_range, weather_category, source FROM both_copies
WHERE 'nan' NOT IN (ltrim(CAST(temperature_max AS VARCHAR), '-'), ltrim(CAST(temperature_min AS VARCHAR), '-'))
    AND temperature_max BETWEEN -30 AND 120 AND temperature_min BETWEEN -30 AND 120
    AND precipitation_probability BETWEEN 0 AND 100 AND precipitation_total >= 0 AND NOT isnan(precipitation_total)
    AND NOT isnan(temp_range) AND weather_category IS NOT NULL AND forecast_date IS NOT NULL AND location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date ORDER BY rank, temperature_max DESC, temperature_min DESC,
  precipitation_probability DESC, precipitation_total DESC, temp_range DESC, weather_category DESC) = 1
