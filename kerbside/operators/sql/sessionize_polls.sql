-- Sessions break after a gap strictly above 7 minutes or a NULL shift; numbered
-- from 1 over each stop and service's history.
WITH f AS (
    SELECT
        *,
        (prev_polled_at IS NULL
         OR epoch_us(polled_at) - epoch_us(prev_polled_at) > 420000000
         OR shift IS NULL) AS is_new_session
    FROM align_polls
)
SELECT
    bus_stop_code, service_no, polled_at, shift, is_new_session,
    CAST(sum(is_new_session::INT) OVER (
        PARTITION BY bus_stop_code, service_no ORDER BY polled_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_no,
    CASE WHEN epoch_us(next_polled_at) - epoch_us(polled_at) <= 420000000 THEN next_polled_at END AS next_poll_in_session,
    eta_1, eta_2, eta_3, gps_1, gps_2, gps_3
FROM f
