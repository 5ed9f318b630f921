-- Average wait of a rider arriving at random against half the scheduled gap.
WITH g AS (
    SELECT bus_stop_code, service_no, period, count(*) AS n_headways,
           avg(CAST(headway_minutes AS DOUBLE)) AS mean_headway,
           stddev_pop(CAST(headway_minutes AS DOUBLE)) AS sd,
           sum(CAST(headway_minutes AS DOUBLE) * CAST(headway_minutes AS DOUBLE)) AS h2,
           sum(CAST(headway_minutes AS DOUBLE)) AS h,
           avg(CAST(scheduled_max_minutes AS DOUBLE)) AS sched
    FROM headways_vs_schedule GROUP BY bus_stop_code, service_no, period
)
SELECT bus_stop_code, service_no, period, n_headways, mean_headway,
       CASE WHEN mean_headway > 0 THEN sd / mean_headway END AS headway_cv,
       CASE WHEN h > 0 THEN h2 / (2.0 * h) END AS actual_wait_minutes,
       sched / 2.0 AS scheduled_wait_minutes,
       CASE WHEN h > 0 THEN h2 / (2.0 * h) END - sched / 2.0 AS excess_wait_minutes
FROM g
