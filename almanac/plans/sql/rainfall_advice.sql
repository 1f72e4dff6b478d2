-- Rainfall total per location and the irrigation advice.
SELECT location_id, CASE WHEN amt > 1.0 THEN 'good_rainfall' ELSE 'irrigate' END AS insight,
  CAST(NULL AS VARCHAR) AS dates, amt AS amount,
  CASE WHEN amt > 1.0 THEN printf('Rain supplies %.2f inches over the period', amt)
       ELSE printf('Only %.2f inches of rain over the period; fields need water', amt) END AS message
FROM (SELECT location_id, CAST(coalesce(sum(CAST(round_even(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 + 0.0 AS amt
      FROM weather_data GROUP BY location_id)
