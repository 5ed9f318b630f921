-- Journey legs resolved on their route: positions, stop count, ride distance.
SELECT
    j.trip, j.route, j.leg, j.service_no, j.direction,
    j.board_stop, b.stop_name AS board_stop_name,
    j.alight_stop, a.stop_name AS alight_stop_name,
    b.stop_sequence AS board_sequence, a.stop_sequence AS alight_sequence,
    a.stop_sequence - b.stop_sequence AS n_stops,
    a.distance_km - b.distance_km AS ride_km,
    b.am_peak_freq_min, b.am_peak_freq_max
FROM journeys j
LEFT JOIN dim_routes b ON b.service_no = j.service_no AND b.direction = j.direction AND b.bus_stop_code = j.board_stop
LEFT JOIN dim_routes a ON a.service_no = j.service_no AND a.direction = j.direction AND a.bus_stop_code = j.alight_stop
