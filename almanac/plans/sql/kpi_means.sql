-- Exact means of stored hundredths, rounded half to even (2 and 1 decimals).
WITH m AS (SELECT location_id,
    sum(CAST(round_even(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)) AS ps, count(CAST(round_even(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)) AS pn,
    sum(CAST(round_even(CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END * 100, 0) AS BIGINT)) AS rs, count(CAST(round_even(CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END * 100, 0) AS BIGINT)) AS rn
  FROM weather_data GROUP BY location_id)
SELECT location_id,
  CASE WHEN pn > 0 THEN CAST(((((ps) - (((ps) % (pn)) + (pn)) % (pn)) // (pn)) + CASE WHEN 2 * ((((ps) % (pn)) + (pn)) % (pn)) > (pn) THEN 1 WHEN 2 * ((((ps) % (pn)) + (pn)) % (pn)) < (pn) THEN 0 ELSE ((((((ps) - (((ps) % (pn)) + (pn)) % (pn)) // (pn))) % 2) + 2) % 2 END) AS DOUBLE) / 100 + 0.0 END AS avg_precip,
  CASE WHEN rn > 0 THEN CAST(((((rs) - (((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) // (10 * rn)) + CASE WHEN 2 * ((((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) > (10 * rn) THEN 1 WHEN 2 * ((((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) < (10 * rn) THEN 0 ELSE ((((((rs) - (((rs) % (10 * rn)) + (10 * rn)) % (10 * rn)) // (10 * rn))) % 2) + 2) % 2 END) AS DOUBLE) / 10 + 0.0 END AS avg_temp_range
FROM m
