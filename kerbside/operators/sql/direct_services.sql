-- Routes riding from the first stop of a two-stop explore request to the second.
WITH req AS (
    SELECT DISTINCT request_id, args[1] AS from_stop, args[2] AS to_stop
    FROM lookup_requests WHERE command = 'explore' AND len(args) = 2
),
pos AS (
    SELECT service_no, direction, bus_stop_code, min(stop_sequence) AS position
    FROM stage_routes WHERE bus_stop_code IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY ALL
)
SELECT q.request_id, f.service_no, f.direction, CAST(t.position - f.position AS INTEGER) AS n_stops
FROM req q
JOIN pos f ON f.bus_stop_code = q.from_stop
JOIN pos t ON t.bus_stop_code = q.to_stop AND t.service_no = f.service_no AND t.direction = f.direction
WHERE f.position < t.position
