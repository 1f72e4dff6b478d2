-- The readable primary store, marked as such.
SELECT location_id, forecast_date, temperature_max, temperature_min, precipitation_probability, precipitation_total, temp_range, weather_category, 'primary' AS source FROM weather_data
