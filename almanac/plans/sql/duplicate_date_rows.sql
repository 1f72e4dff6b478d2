-- Every copy of a location and date stored more than once, with copies and identity.
WITH g AS (SELECT location_id, forecast_date, count(*) AS copies, (count(temperature_max) = 0 OR (count(temperature_max) = count(*) AND min(temperature_max) IS NOT DISTINCT FROM max(temperature_max))) AND (count(temperature_min) = 0 OR (count(temperature_min) = count(*) AND min(temperature_min) IS NOT DISTINCT FROM max(temperature_min))) AND (count(precipitation_probability) = 0 OR (count(precipitation_probability) = count(*) AND min(precipitation_probability) IS NOT DISTINCT FROM max(precipitation_probability))) AND (count(precipitation_total) = 0 OR (count(precipitation_total) = count(*) AND min(precipitation_total) IS NOT DISTINCT FROM max(precipitation_total))) AND (count(temp_range) = 0 OR (count(temp_range) = count(*) AND min(temp_range) IS NOT DISTINCT FROM max(temp_range))) AND (count(weather_category) = 0 OR (count(weather_category) = count(*) AND min(weather_category) IS NOT DISTINCT FROM max(weather_category))) AS identical
  FROM weather_data GROUP BY location_id, forecast_date HAVING count(*) > 1)
SELECT w.location_id, w.forecast_date, w.temperature_max, w.temperature_min, w.precipitation_probability, w.precipitation_total, w.temp_range, w.weather_category, g.copies, g.identical
FROM weather_data w JOIN g USING (location_id, forecast_date)
