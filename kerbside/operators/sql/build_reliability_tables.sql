-- Row count of every relation the build writes.
SELECT 'flatten_arrivals' AS relation, count(*) AS n_rows FROM flatten_arrivals
UNION ALL
SELECT 'stage_stops' AS relation, count(*) AS n_rows FROM stage_stops
UNION ALL
SELECT 'stage_routes' AS relation, count(*) AS n_rows FROM stage_routes
UNION ALL
SELECT 'stage_services' AS relation, count(*) AS n_rows FROM stage_services
UNION ALL
SELECT 'pivot_polls' AS relation, count(*) AS n_rows FROM pivot_polls
UNION ALL
SELECT 'track_observations' AS relation, count(*) AS n_rows FROM track_observations
UNION ALL
SELECT 'bus_calls' AS relation, count(*) AS n_rows FROM bus_calls
UNION ALL
SELECT 'score_predictions' AS relation, count(*) AS n_rows FROM score_predictions
UNION ALL
SELECT 'headways_vs_schedule' AS relation, count(*) AS n_rows FROM headways_vs_schedule
UNION ALL
SELECT 'dim_stops' AS relation, count(*) AS n_rows FROM dim_stops
UNION ALL
SELECT 'dim_routes' AS relation, count(*) AS n_rows FROM dim_routes
UNION ALL
SELECT 'journey_legs' AS relation, count(*) AS n_rows FROM journey_legs
