-- Stored rows per location against 28, exact and at least.
SELECT location_id, count(*) AS observed, count(*) = 28 AS passed_exact, count(*) >= 28 AS passed_at_least
FROM weather_data GROUP BY location_id
