-- For each day scoring under 40, the nearest other place within 500 km that scores 80 or more that day.
WITH clean AS (SELECT location_id, forecast_date, CASE WHEN NOT isnan(temperature_max) THEN temperature_max END AS hi,
    CASE WHEN NOT isnan(precipitation_probability) THEN precipitation_probability END AS prob FROM weather_data),
scores AS (SELECT location_id, forecast_date, latitude AS lat, longitude AS lon, CAST(min(greatest(0, least(100, round_even(
    100 - prob * 0.6 + CASE WHEN hi < 45 THEN -30 WHEN hi > 92 THEN -20 WHEN hi BETWEEN 65 AND 85 THEN 10 ELSE 0 END, 0)))) AS INTEGER) AS score
  FROM clean JOIN locations USING (location_id) WHERE prob IS NOT NULL GROUP BY ALL),
near AS (SELECT p.location_id, p.forecast_date, p.score, g.location_id AS nearby_id, g.score AS nearby_score,
    2 * 6371 * asin(sqrt(least(1, pow(sin(radians(g.lat - p.lat) / 2), 2)
      + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2)))) AS distance_km
  FROM scores p JOIN scores g USING (forecast_date) WHERE p.score < 40 AND g.score >= 80 AND (p.lat <> g.lat OR p.lon <> g.lon))
SELECT * FROM near WHERE distance_km <= 500
QUALIFY row_number() OVER (PARTITION BY location_id, forecast_date ORDER BY distance_km, nearby_id) = 1
