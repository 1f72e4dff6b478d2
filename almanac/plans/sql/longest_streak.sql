-- Longest run of consecutive rows (series order) scoring at least 70.
WITH s AS (SELECT location_id, coalesce(CAST(greatest(0, least(100, round_even(100 - CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END * 0.6
      + CASE WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < 45 THEN -30 WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 92 THEN -20
             WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END >= 65 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END <= 85 THEN 10 ELSE 0 END, 0))) AS INTEGER) >= 70, false) AS good,
    row_number() OVER (PARTITION BY location_id ORDER BY forecast_date NULLS FIRST,
    CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END NULLS FIRST, coalesce((CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END NULLS FIRST, coalesce((CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END NULLS FIRST, coalesce((CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END NULLS FIRST, coalesce((CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END NULLS FIRST, coalesce((CAST(temp_range AS VARCHAR) IN ('nan', '-nan')), false),
    weather_category NULLS FIRST) AS rn FROM weather_data),
g AS (SELECT location_id, good, rn - row_number() OVER (PARTITION BY location_id, good ORDER BY rn) AS grp FROM s),
runs AS (SELECT location_id, count(*) FILTER (WHERE good) AS len FROM g GROUP BY location_id, good, grp)
SELECT location_id, CAST(coalesce(max(len), 0) AS INTEGER) AS streak FROM runs GROUP BY location_id
