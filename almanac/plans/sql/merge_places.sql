-- The stored rows with the id registered first at each place; of several ids, the first with rows for a date keeps them.
WITH ids AS (SELECT location_id, added_at,
    first_value(location_id) OVER (PARTITION BY latitude, longitude ORDER BY added_at, location_id) AS kept FROM locations),
owned AS (SELECT w.*, coalesce(kept, w.location_id) AS kept, added_at FROM weather_data w LEFT JOIN ids USING (location_id))
SELECT kept AS location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total,
  temp_range, weather_category, location_id AS source_id
FROM owned QUALIFY rank() OVER (PARTITION BY kept, forecast_date ORDER BY added_at, location_id) = 1
