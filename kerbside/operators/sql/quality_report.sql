-- One line per declared data test with its failure count and status.
WITH lines AS (
    SELECT 'unique:' || relation AS check_name, count(*) AS n_failures FROM check_unique_keys GROUP BY relation
    UNION ALL
    SELECT 'unique:' || r, 0 FROM (VALUES ('flatten_arrivals'), ('stage_stops'), ('stage_routes'), ('stage_services'),
                                          ('pivot_polls'), ('track_observations'), ('dim_stops')) v(r)
    WHERE r NOT IN (SELECT relation FROM check_unique_keys)
    UNION ALL
    SELECT 'not_null:' || relation || '.' || column_name, n_nulls FROM check_not_null
    UNION ALL
    SELECT 'accepted_values:' || r || '.' || c, (SELECT count(*) FROM check_accepted_values a WHERE a.relation = r AND a.column_name = c)
    FROM (VALUES ('flatten_arrivals', 'slot'), ('journey_legs', 'trip'), ('journey_legs', 'route')) v(r, c)
    UNION ALL
    SELECT 'relationships:stage_routes.bus_stop_code', count(*) FROM check_route_stop_orphans
    UNION ALL
    SELECT 'leg_order:journey_legs', count(*) FROM check_leg_order
)
SELECT check_name, CAST(n_failures AS BIGINT) AS n_failures,
       CASE WHEN n_failures = 0 THEN 'pass'
            WHEN check_name LIKE 'relationships:%' THEN 'warn' ELSE 'error' END AS status
FROM lines
