-- Key values held by more than one row in the relations with a declared unique grain.
SELECT 'flatten_arrivals' AS relation,
       strftime(polled_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || bus_stop_code || '|' || service_no || '|' || CAST(slot AS VARCHAR) AS key_text,
       count(*) AS n_rows
FROM flatten_arrivals
WHERE polled_at IS NOT NULL AND bus_stop_code IS NOT NULL AND service_no IS NOT NULL AND slot IS NOT NULL
GROUP BY polled_at, bus_stop_code, service_no, slot HAVING count(*) > 1
UNION ALL
SELECT 'stage_stops', bus_stop_code, count(*) FROM stage_stops
WHERE bus_stop_code IS NOT NULL GROUP BY bus_stop_code HAVING count(*) > 1
UNION ALL
SELECT 'stage_routes', service_no || '|' || CAST(direction AS VARCHAR) || '|' || CAST(stop_sequence AS VARCHAR), count(*)
FROM stage_routes WHERE service_no IS NOT NULL AND direction IS NOT NULL AND stop_sequence IS NOT NULL
GROUP BY service_no, direction, stop_sequence HAVING count(*) > 1
UNION ALL
SELECT 'stage_services', service_no || '|' || CAST(direction AS VARCHAR), count(*)
FROM stage_services WHERE service_no IS NOT NULL AND direction IS NOT NULL
GROUP BY service_no, direction HAVING count(*) > 1
UNION ALL
SELECT 'pivot_polls', bus_stop_code || '|' || service_no || '|' || strftime(polled_at, '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM pivot_polls WHERE bus_stop_code IS NOT NULL AND service_no IS NOT NULL AND polled_at IS NOT NULL
GROUP BY bus_stop_code, service_no, polled_at HAVING count(*) > 1
UNION ALL
SELECT 'track_observations', call_id || '|' || strftime(polled_at, '%Y-%m-%d %H:%M:%S.%f'), count(*)
FROM track_observations WHERE call_id IS NOT NULL AND polled_at IS NOT NULL
GROUP BY call_id, polled_at HAVING count(*) > 1
UNION ALL
SELECT 'dim_stops', bus_stop_code, count(*) FROM dim_stops
WHERE bus_stop_code IS NOT NULL GROUP BY bus_stop_code HAVING count(*) > 1
