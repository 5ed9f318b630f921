-- Ordered, labelled stops of each one-service explore request, directions 1 and 2.
WITH req AS (
    SELECT DISTINCT request_id, upper(args[1]) AS service_no
    FROM lookup_requests WHERE command = 'explore' AND len(args) = 1
),
lab AS (
    SELECT bus_stop_code, min(stop_name || ' (' || road_name || ')') AS label
    FROM stage_stops WHERE bus_stop_code IS NOT NULL GROUP BY bus_stop_code
)
SELECT q.request_id, r.service_no, r.direction, r.stop_sequence, r.bus_stop_code, coalesce(l.label, '?') AS label
FROM req q
JOIN stage_routes r ON r.service_no = q.service_no AND r.direction IN (1, 2)
LEFT JOIN lab l ON l.bus_stop_code = r.bus_stop_code
