-- Observed headways at each leg's boarding stop, per period.
WITH legs AS (SELECT DISTINCT trip, route, leg, service_no, board_stop FROM journeys)
SELECT
    l.trip, l.route, l.leg, l.service_no, l.board_stop, h.period,
    count(*) AS n_headways,
    quantile_cont(CAST(h.headway_minutes AS DOUBLE), 0.5) AS median_headway,
    quantile_cont(CAST(h.headway_minutes AS DOUBLE), 0.9) AS p90_headway,
    avg(CASE WHEN h.scheduled_max_minutes IS NULL THEN NULL
             WHEN h.headway_minutes > h.scheduled_max_minutes THEN 1.0 ELSE 0.0 END) AS share_above
FROM legs l
JOIN headways_vs_schedule h ON h.bus_stop_code = l.board_stop AND h.service_no = l.service_no
GROUP BY l.trip, l.route, l.leg, l.service_no, l.board_stop, h.period
