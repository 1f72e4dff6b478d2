-- First and last stored date per location and the span label.
SELECT location_id, min(forecast_date) AS first_date, max(forecast_date) AS last_date,
  strftime(min(forecast_date), '%b %d') || ' - ' || strftime(max(forecast_date), '%b %d, %Y') AS span_label
FROM weather_data GROUP BY location_id
