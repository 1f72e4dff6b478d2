-- Runs of at least three calendar days of heat, frost or no rain.
WITH clean AS (SELECT location_id, forecast_date,
    CASE WHEN NOT isnan(temperature_max) THEN temperature_max END AS hi,
    CASE WHEN NOT isnan(temperature_min) THEN temperature_min END AS lo,
    CASE WHEN NOT isnan(precipitation_total) THEN precipitation_total END AS rain FROM weather_data),
days AS (SELECT location_id, forecast_date, 'heat' AS kind FROM clean WHERE hi > 88
  UNION SELECT location_id, forecast_date, 'frost' FROM clean WHERE lo < 32
  UNION SELECT location_id, forecast_date, 'dry' FROM clean WHERE rain <= 0),
starts AS (SELECT * FROM days d WHERE NOT EXISTS (SELECT 1 FROM days p
    WHERE p.location_id = d.location_id AND p.kind = d.kind AND p.forecast_date = d.forecast_date - 1)),
ends AS (SELECT * FROM days d WHERE NOT EXISTS (SELECT 1 FROM days n
    WHERE n.location_id = d.location_id AND n.kind = d.kind AND n.forecast_date = d.forecast_date + 1)),
spells AS (SELECT s.location_id, s.kind, s.forecast_date AS start_date, min(e.forecast_date) AS end_date
  FROM starts s JOIN ends e ON e.location_id = s.location_id AND e.kind = s.kind AND e.forecast_date >= s.forecast_date
  GROUP BY ALL)
SELECT location_id, kind, start_date, end_date, CAST(end_date - start_date + 1 AS INTEGER) AS days
FROM spells WHERE end_date - start_date + 1 >= 3
