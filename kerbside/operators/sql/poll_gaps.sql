-- Poll punctuality per stop over distinct poll times.
WITH p AS (SELECT DISTINCT bus_stop_code, polled_at FROM bus_snapshots),
g AS (
    SELECT bus_stop_code,
           epoch_us(polled_at) - epoch_us(lag(polled_at) OVER (PARTITION BY bus_stop_code ORDER BY polled_at)) AS gap
    FROM p
)
SELECT bus_stop_code, count(*) AS n_polls,
       avg(CASE WHEN gap IS NULL THEN NULL WHEN gap <= 330000000 THEN 1.0 ELSE 0.0 END) AS on_time_share,
       max(gap) / 60000000.0 AS longest_gap_minutes
FROM g GROUP BY bus_stop_code
