-- Stops with distinct service counts and whether they had predictions in the last day of the log.
WITH as_of AS (SELECT max(polled_at) AS t FROM bus_snapshots),
n AS (
    SELECT bus_stop_code, count(DISTINCT service_no) AS n_services
    FROM stage_routes WHERE bus_stop_code IS NOT NULL GROUP BY bus_stop_code
),
tracked AS (
    SELECT DISTINCT f.bus_stop_code
    FROM flatten_arrivals f, as_of
    WHERE epoch_us(f.polled_at) > epoch_us(as_of.t) - 86400000000
)
SELECT
    s.bus_stop_code, s.stop_name, s.road_name, s.latitude, s.longitude,
    CAST(coalesce(n.n_services, 0) AS BIGINT) AS n_services,
    t.bus_stop_code IS NOT NULL AS is_tracked
FROM stage_stops s
LEFT JOIN n ON n.bus_stop_code = s.bus_stop_code
LEFT JOIN tracked t ON t.bus_stop_code = s.bus_stop_code
