-- Lowest direction in which each service calls at each stop.
SELECT service_no, bus_stop_code, min(direction) AS direction
FROM stage_routes
WHERE service_no IS NOT NULL AND bus_stop_code IS NOT NULL
GROUP BY service_no, bus_stop_code
