-- Route stops whose code is missing from the stop list.
SELECT r.service_no, r.direction, r.stop_sequence, r.bus_stop_code
FROM stage_routes r
WHERE r.bus_stop_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stage_stops s WHERE s.bus_stop_code = r.bus_stop_code)
