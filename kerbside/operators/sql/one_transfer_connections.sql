-- Trips with exactly one change between the two stops of each two-stop explore request.
WITH req AS (
    SELECT DISTINCT request_id, args[1] AS from_stop, args[2] AS to_stop
    FROM lookup_requests WHERE command = 'explore' AND len(args) = 2
),
pos AS (
    SELECT service_no, direction, bus_stop_code, min(stop_sequence) AS position
    FROM stage_routes WHERE bus_stop_code IS NOT NULL AND stop_sequence IS NOT NULL GROUP BY ALL
),
first_ride AS (
    SELECT q.request_id, q.from_stop, a.service_no, a.direction, b.bus_stop_code AS transfer_stop, b.position - a.position AS n
    FROM req q JOIN pos a ON a.bus_stop_code = q.from_stop
    JOIN pos b ON b.service_no = a.service_no AND b.direction = a.direction AND b.position > a.position
),
second_ride AS (
    SELECT q.request_id, q.to_stop, b.service_no, b.direction, a.bus_stop_code AS transfer_stop, b.position - a.position AS n
    FROM req q JOIN pos b ON b.bus_stop_code = q.to_stop
    JOIN pos a ON a.service_no = b.service_no AND a.direction = b.direction AND a.position < b.position
)
SELECT f.request_id, f.service_no AS first_service, f.direction AS first_direction, f.transfer_stop,
       s.service_no AS second_service, s.direction AS second_direction, CAST(f.n + s.n AS INTEGER) AS n_stops
FROM first_ride f JOIN second_ride s ON s.request_id = f.request_id AND s.transfer_stop = f.transfer_stop
WHERE f.transfer_stop <> f.from_stop AND f.transfer_stop <> s.to_stop
  AND NOT (f.service_no = s.service_no AND f.direction = s.direction)
