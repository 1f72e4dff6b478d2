-- Row-count check over every registered location.
SELECT l.location_id, l.active, coalesce(w.n, 0) AS observed, coalesce(w.n, 0) >= 28 AS passed
FROM locations l LEFT JOIN (SELECT location_id, count(*) AS n FROM weather_data GROUP BY location_id) w USING (location_id)
