-- Per registered place: latest stored date, latest landing, last good landing, staleness on 2026-12-31.
WITH s AS (SELECT location_id, max(forecast_date) AS last_stored_date FROM weather_data GROUP BY location_id),
p AS (SELECT location_id, max(fetched_at) AS last_landed, max(fetched_at) FILTER (WHERE status = 200) AS last_ok
  FROM forecast_payloads GROUP BY location_id)
SELECT l.location_id, l.active, s.last_stored_date, p.last_landed, p.last_ok,
  CAST(DATE '2026-12-31' - CAST(timezone('UTC', p.last_landed) AS DATE) AS INTEGER) AS days_since_landing,
  coalesce(l.active AND (p.last_landed IS NULL OR DATE '2026-12-31' - CAST(timezone('UTC', p.last_landed) AS DATE) > 2), false) AS stale
FROM locations l LEFT JOIN s USING (location_id) LEFT JOIN p USING (location_id)
