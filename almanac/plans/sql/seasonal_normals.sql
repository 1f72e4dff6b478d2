-- Each day's maximum and the mean maximum of the 15 days around the same day of all earlier years.
WITH maxima AS (SELECT location_id, forecast_date, max(temperature_max) AS temperature_max
  FROM weather_data WHERE NOT isnan(temperature_max) GROUP BY ALL),
back AS (SELECT location_id, forecast_date, CAST(forecast_date - to_years(CAST(k AS INTEGER)) AS DATE) AS centre
  FROM maxima, range(1, 20) AS r(k))
SELECT m.location_id, m.forecast_date, any_value(m.temperature_max) AS temperature_max,
  avg(p.temperature_max) AS normal_max, count(p.temperature_max) AS days
FROM maxima m JOIN back b USING (location_id, forecast_date)
LEFT JOIN maxima p ON p.location_id = m.location_id AND p.forecast_date BETWEEN b.centre - 7 AND b.centre + 7
GROUP BY m.location_id, m.forecast_date
