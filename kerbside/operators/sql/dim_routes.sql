-- Route stops with stop names and the service's category and peak frequencies.
SELECT
    r.service_no, r.direction, r.stop_sequence, r.bus_stop_code, s.stop_name, s.road_name,
    r.distance_km, r.operator, v.category,
    v.am_peak_freq_min, v.am_peak_freq_max, v.pm_peak_freq_min, v.pm_peak_freq_max
FROM stage_routes r
LEFT JOIN stage_stops s ON s.bus_stop_code = r.bus_stop_code
LEFT JOIN stage_services v ON v.service_no = r.service_no AND v.direction = r.direction
