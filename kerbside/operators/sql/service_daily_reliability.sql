-- Daily reliability per service and local date.
WITH d AS (
    SELECT service_no, CAST(make_timestamp(epoch_us(first_seen_at) + 28800000000) AS DATE) AS local_date,
           count(*) AS n_calls,
           count(*) FILTER (WHERE outcome = 'arrived') AS n_arrived,
           count(*) FILTER (WHERE outcome = 'vanished') AS n_vanished,
           count(*) FILTER (WHERE outcome = 'unknown') AS n_unknown
    FROM bus_calls GROUP BY ALL
),
h AS (
    SELECT service_no, CAST(make_timestamp(epoch_us(arrived_at) + 28800000000) AS DATE) AS local_date,
           quantile_cont(CAST(headway_minutes AS DOUBLE), 0.5) AS median_headway,
           avg(CASE WHEN scheduled_max_minutes IS NULL THEN NULL
                    WHEN headway_minutes > scheduled_max_minutes THEN 1.0 ELSE 0.0 END) AS share_above
    FROM headways_vs_schedule GROUP BY ALL
)
SELECT d.service_no, d.local_date, d.n_calls, d.n_arrived, d.n_vanished, d.n_unknown,
       d.n_vanished / d.n_calls AS ghost_share, h.median_headway, h.share_above
FROM d LEFT JOIN h ON h.service_no = d.service_no AND h.local_date = d.local_date
