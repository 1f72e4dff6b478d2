-- Expected clean column names missing from the stored table and from its backup.
WITH expected(pos, name) AS (VALUES (1, 'forecast_date'), (2, 'temperature_max'), (3, 'temperature_min'),
    (4, 'precipitation_probability'), (5, 'precipitation_total'), (6, 'temp_range'), (7, 'weather_category')),
present AS (SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('weather_data', 'weather_backup')),
per_table AS (SELECT 'weather_data' AS table_name, pos, name FROM expected
    UNION ALL SELECT 'weather_backup', pos, name FROM expected),
missing AS (SELECT p.table_name, p.pos, p.name FROM per_table p
    LEFT JOIN present c ON c.table_name = p.table_name AND c.column_name = p.name WHERE c.column_name IS NULL)
SELECT t.table_name, CAST(count(m.name) AS INTEGER) AS observed,
  coalesce(string_agg(m.name, ', ' ORDER BY m.pos), '') AS missing, count(m.name) = 0 AS passed
FROM (VALUES ('weather_data'), ('weather_backup')) t(table_name) LEFT JOIN missing m USING (table_name)
GROUP BY t.table_name
