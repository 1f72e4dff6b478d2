-- Stored Hot, Rainy and Mild days per location.
SELECT location_id,
  count(*) FILTER (WHERE weather_category = 'Hot') AS hot_days,
  count(*) FILTER (WHERE weather_category = 'Rainy') AS rainy_days,
  count(*) FILTER (WHERE weather_category = 'Mild') AS mild_days
FROM weather_data GROUP BY location_id
