-- NULL counts of the ten columns declared never null.
SELECT 'flatten_arrivals' AS relation, 'polled_at' AS column_name, count(*) FILTER (WHERE polled_at IS NULL) AS n_nulls FROM flatten_arrivals
UNION ALL SELECT 'flatten_arrivals', 'bus_stop_code', count(*) FILTER (WHERE bus_stop_code IS NULL) FROM flatten_arrivals
UNION ALL SELECT 'flatten_arrivals', 'service_no', count(*) FILTER (WHERE service_no IS NULL) FROM flatten_arrivals
UNION ALL SELECT 'flatten_arrivals', 'estimated_arrival', count(*) FILTER (WHERE estimated_arrival IS NULL) FROM flatten_arrivals
UNION ALL SELECT 'flatten_arrivals', 'is_monitored', count(*) FILTER (WHERE is_monitored IS NULL) FROM flatten_arrivals
UNION ALL SELECT 'stage_stops', 'bus_stop_code', count(*) FILTER (WHERE bus_stop_code IS NULL) FROM stage_stops
UNION ALL SELECT 'stage_routes', 'bus_stop_code', count(*) FILTER (WHERE bus_stop_code IS NULL) FROM stage_routes
UNION ALL SELECT 'track_observations', 'call_id', count(*) FILTER (WHERE call_id IS NULL) FROM track_observations
UNION ALL SELECT 'dim_stops', 'bus_stop_code', count(*) FILTER (WHERE bus_stop_code IS NULL) FROM dim_stops
UNION ALL SELECT 'dim_routes', 'service_no', count(*) FILTER (WHERE service_no IS NULL) FROM dim_routes
