-- Age of each stop's newest poll and actual against expected poll counts.
WITH a AS (SELECT max(polled_at) AS t FROM bus_snapshots),
s AS (
    SELECT bus_stop_code, min(polled_at) AS first_polled_at, max(polled_at) AS newest_polled_at,
           count(DISTINCT polled_at) AS n_polls
    FROM bus_snapshots GROUP BY bus_stop_code
)
SELECT
    s.bus_stop_code, s.first_polled_at, s.newest_polled_at,
    (epoch_us(a.t) - epoch_us(s.newest_polled_at)) / 60000000.0 AS age_minutes,
    s.n_polls,
    CAST((epoch_us(s.newest_polled_at) - epoch_us(s.first_polled_at)) // 300000000 + 1 AS BIGINT) AS expected_polls,
    s.n_polls / ((epoch_us(s.newest_polled_at) - epoch_us(s.first_polled_at)) // 300000000 + 1) AS volume_ratio
FROM s, a
