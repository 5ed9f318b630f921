-- Values outside their declared domains, NULLs ignored.
SELECT 'flatten_arrivals' AS relation, 'slot' AS column_name, CAST(slot AS VARCHAR) AS value, count(*) AS n_rows
FROM flatten_arrivals WHERE slot IS NOT NULL AND slot NOT IN (1, 2, 3) GROUP BY slot
UNION ALL
SELECT 'journey_legs', 'trip', trip, count(*) FROM journey_legs
WHERE trip IS NOT NULL AND trip NOT IN ('to_work', 'to_home') GROUP BY trip
UNION ALL
SELECT 'journey_legs', 'route', route, count(*) FROM journey_legs
WHERE route IS NOT NULL AND route NOT IN ('A', 'B') GROUP BY route
