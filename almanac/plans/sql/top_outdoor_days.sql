-- The three best days scoring at least 80 per location.
WITH s AS (SELECT *, CAST(greatest(0, least(100, round_even(100 - CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END * 0.6
      + CASE WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < 45 THEN -30 WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 92 THEN -20
             WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END >= 65 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END <= 85 THEN 10 ELSE 0 END, 0))) AS INTEGER) AS score FROM weather_data),
r AS (SELECT location_id, forecast_date, score,
    row_number() OVER (PARTITION BY location_id ORDER BY score DESC, forecast_date NULLS FIRST,
    CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END NULLS FIRST, coalesce((CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END NULLS FIRST, coalesce((CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END NULLS FIRST, coalesce((CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END NULLS FIRST, coalesce((CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END NULLS FIRST, coalesce((CAST(temp_range AS VARCHAR) IN ('nan', '-nan')), false),
    weather_category NULLS FIRST) AS rank
  FROM s WHERE score >= 80)
SELECT location_id, CAST(rank AS INTEGER) AS rank, forecast_date, score FROM r WHERE rank <= 3
