-- One reliability line per stop with calls.
WITH o AS (
    SELECT bus_stop_code, count(*) AS n_calls,
           avg(CASE WHEN outcome = 'arrived' THEN 1.0 ELSE 0.0 END) AS arrived_share,
           avg(CASE WHEN outcome = 'vanished' THEN 1.0 ELSE 0.0 END) AS vanished_share
    FROM bus_calls GROUP BY bus_stop_code
),
e AS (
    SELECT bus_stop_code, quantile_cont(CAST(error_minutes AS DOUBLE), 0.5) AS median_error_minutes
    FROM score_predictions WHERE error_minutes IS NOT NULL GROUP BY bus_stop_code
),
h AS (
    SELECT bus_stop_code, count(*) AS n_headways,
           avg(CASE WHEN scheduled_max_minutes IS NULL THEN NULL
                    WHEN headway_minutes > scheduled_max_minutes THEN 1.0 ELSE 0.0 END) AS share_above
    FROM headways_vs_schedule GROUP BY bus_stop_code
),
g AS (
    SELECT bus_stop_code, avg(CASE WHEN is_monitored THEN 1.0 ELSE 0.0 END) AS gps_share
    FROM flatten_arrivals GROUP BY bus_stop_code
)
SELECT o.bus_stop_code, o.n_calls, o.arrived_share, o.vanished_share, e.median_error_minutes,
       CAST(coalesce(h.n_headways, 0) AS BIGINT) AS n_headways, h.share_above, g.gps_share
FROM o
LEFT JOIN e ON e.bus_stop_code = o.bus_stop_code
LEFT JOIN h ON h.bus_stop_code = o.bus_stop_code
LEFT JOIN g ON g.bus_stop_code = o.bus_stop_code
