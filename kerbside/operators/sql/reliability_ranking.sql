-- Ten services per period with the largest share of gaps above the timetable.
WITH g AS (
    SELECT
        period, service_no, count(*) AS n_headways,
        avg(CASE WHEN headway_minutes > scheduled_max_minutes THEN 1.0 ELSE 0.0 END) AS share_above,
        quantile_cont(CAST(headway_minutes AS DOUBLE), 0.5) AS median_headway,
        quantile_cont(CAST(headway_minutes AS DOUBLE), 0.9) AS p90_headway
    FROM headways_vs_schedule
    WHERE scheduled_max_minutes IS NOT NULL
    GROUP BY period, service_no
),
r AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY period ORDER BY share_above DESC, n_headways DESC, service_no ASC) AS INTEGER) AS rank
    FROM g
)
SELECT period, rank, service_no, n_headways, share_above, median_headway, p90_headway
FROM r
WHERE rank <= 10
