-- Each day's maximum and the mean maximum of all other places within 500 km.
WITH maxima AS (SELECT location_id, forecast_date, max(temperature_max) AS temperature_max, latitude AS lat, longitude AS lon
  FROM weather_data JOIN locations USING (location_id) WHERE NOT isnan(temperature_max) GROUP BY ALL),
near AS (SELECT a.location_id, b.location_id AS other FROM locations a JOIN locations b ON a.location_id <> b.location_id
  AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 500)
SELECT m.location_id, m.forecast_date, any_value(m.temperature_max) AS temperature_max, count(*) AS neighbours,
  avg(o.temperature_max) AS neighbour_max
FROM maxima m JOIN near n USING (location_id) JOIN maxima o ON o.location_id = n.other AND o.forecast_date = m.forecast_date
GROUP BY m.location_id, m.forecast_date
