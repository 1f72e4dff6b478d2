-- The three advice panels with their audience.
SELECT location_id, 'traffic' AS audience, position, insight, dates, amount, message FROM (SELECT location_id, CAST(row_number() OVER (PARTITION BY location_id ORDER BY o) AS INTEGER) AS position, insight, dates, amount, message
FROM (SELECT *, 1 AS o FROM (SELECT location_id, 'traffic_risk' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Rain likely on the roads: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END >= 50 GROUP BY location_id)
UNION ALL
SELECT *, 2 AS o FROM (SELECT location_id, 'best_commute' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Dry and not too hot for driving to work: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END < 20 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < 90 GROUP BY location_id)
UNION ALL
SELECT *, 3 AS o FROM (SELECT location_id, 'wet_roads' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Measurable rain, longer braking distance: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 3), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END > 0.1 GROUP BY location_id)
UNION ALL
SELECT *, 4 AS o FROM (SELECT location_id, 'heat_advisory' AS insight, CAST(NULL AS VARCHAR) AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('%d hot afternoons ahead for cars and drivers', count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 88 GROUP BY location_id)))
UNION ALL SELECT location_id, 'agriculture', position, insight, dates, amount, message FROM (SELECT location_id, CAST(position AS INTEGER) AS position, insight, dates, amount, message FROM (SELECT location_id, 1 AS position, insight, dates, amount, message FROM (SELECT l.location_id, coalesce(f.insight, 'no_frost') AS insight, f.dates, coalesce(f.amount, 0.0) AS amount,
  coalesce(f.message, 'All nights stay at or above freezing') AS message
FROM (SELECT DISTINCT location_id FROM weather_data) l LEFT JOIN (SELECT location_id, 'frost_risk' AS insight, array_to_string(list_transform(list(forecast_date ORDER BY forecast_date), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Nights below freezing: %s; %d in all', array_to_string(list_transform(list(forecast_date ORDER BY forecast_date), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END < 32 GROUP BY location_id) f USING (location_id))
UNION ALL SELECT location_id, 2, insight, dates, amount, message FROM (SELECT location_id, CASE WHEN amt > 1.0 THEN 'good_rainfall' ELSE 'irrigate' END AS insight,
  CAST(NULL AS VARCHAR) AS dates, amt AS amount,
  CASE WHEN amt > 1.0 THEN printf('Rain supplies %.2f inches over the period', amt)
       ELSE printf('Only %.2f inches of rain over the period; fields need water', amt) END AS message
FROM (SELECT location_id, CAST(coalesce(sum(CAST(round_even(CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END * 100, 0) AS BIGINT)), 0) AS DOUBLE) / 100 + 0.0 AS amt
      FROM weather_data GROUP BY location_id))
UNION ALL SELECT location_id, 3, insight, dates, amount, message FROM (SELECT location_id, 'planting_window' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 4), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Mild and mostly dry, fit for sowing: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 4), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END >= 50 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END <= 85 AND CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END < 40 GROUP BY location_id)))
UNION ALL SELECT location_id, 'tourism', position, insight, dates, amount, message FROM (SELECT location_id, CAST(row_number() OVER (PARTITION BY location_id ORDER BY o) AS INTEGER) AS position, insight, dates, amount, message
FROM (SELECT location_id, position AS o, insight, dates, amount, message FROM (WITH s AS (SELECT *, CAST(greatest(0, least(100, round_even(100 - CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END * 0.6
      + CASE WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < 45 THEN -30 WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 92 THEN -20
             WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END >= 65 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END <= 85 THEN 10 ELSE 0 END, 0))) AS INTEGER) AS score FROM weather_data),
r AS (SELECT location_id, forecast_date, row_number() OVER (PARTITION BY location_id ORDER BY score DESC, forecast_date NULLS FIRST,
    CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END NULLS FIRST, coalesce((CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_min END NULLS FIRST, coalesce((CAST(temperature_min AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END NULLS FIRST, coalesce((CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_total END NULLS FIRST, coalesce((CAST(precipitation_total AS VARCHAR) IN ('nan', '-nan')), false),
    CASE WHEN (CAST(temp_range AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temp_range END NULLS FIRST, coalesce((CAST(temp_range AS VARCHAR) IN ('nan', '-nan')), false),
    weather_category NULLS FIRST) AS rank
      FROM s WHERE score >= 80),
d AS (SELECT location_id, array_to_string(list_transform(list(forecast_date ORDER BY rank), lambda x: strftime(x, '%b %d')), ', ') AS dates
      FROM r WHERE rank <= 3 GROUP BY location_id),
c AS (SELECT location_id, count(*) AS n FROM s WHERE score >= 80 GROUP BY location_id)
SELECT location_id, 1 AS position, 'sightseeing_downtown' AS insight, dates, CAST(n AS DOUBLE) AS amount,
  printf('City walks suit %s; %d days reach the top scores', dates, n) AS message FROM d JOIN c USING (location_id)
UNION ALL
SELECT location_id, 2, 'sightseeing_park', dates, CAST(n AS DOUBLE), printf('Open-air sights suit %s', dates) FROM d JOIN c USING (location_id)
UNION ALL
SELECT location_id, 3, 'airport_delays', CAST(NULL AS VARCHAR), CAST(n AS DOUBLE), 'Flights should run to schedule on the top-scoring days' FROM d JOIN c USING (location_id))
UNION ALL SELECT location_id, 4, insight, dates, amount, message FROM (SELECT location_id, 'avoid_outdoor' AS insight, array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 2), lambda x: strftime(x, '%b %d')), ', ') AS dates, CAST(count(*) AS DOUBLE) AS amount, printf('Low outdoor score, plan something indoors: %s; %d in all', array_to_string(list_transform(list_slice(list(forecast_date ORDER BY forecast_date), 1, 2), lambda x: strftime(x, '%b %d')), ', '), count(*)) AS message
FROM weather_data WHERE CAST(greatest(0, least(100, round_even(100 - CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END * 0.6
      + CASE WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END < 45 THEN -30 WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END > 92 THEN -20
             WHEN CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END >= 65 AND CASE WHEN (CAST(temperature_max AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE temperature_max END <= 85 THEN 10 ELSE 0 END, 0))) AS INTEGER) < 40 GROUP BY location_id)
UNION ALL SELECT location_id, 5, 'good_streak', CAST(NULL AS VARCHAR), CAST(streak AS DOUBLE), printf('%d pleasant days in a row at most', streak)
  FROM (WITH s AS (SELECT location_id, coalesce(CAST(greatest(0, least(100, round_even(100 - CASE WHEN (CAST(precipitation_probability AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE precipitation_probability END * 0.6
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
) WHERE streak > 0))
