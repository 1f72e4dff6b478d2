-- Highest maximum and lowest minimum per location, one decimal; NaN is missing.
SELECT location_id,
  (round_even((max(CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END)) * 10, 0) / 10 + 0.0) AS peak_temp,
  (round_even((min(CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END)) * 10, 0) / 10 + 0.0) AS lowest_temp
FROM weather_data GROUP BY location_id
