-- Shifts summed within each session give the bus index of every present ETA.
WITH g AS (
    SELECT
        *,
        sum(CASE WHEN is_new_session THEN 0 ELSE shift END) OVER (
            PARTITION BY bus_stop_code, service_no, session_no ORDER BY polled_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS buses_gone
    FROM sessionize_polls
),
u AS (
    SELECT bus_stop_code, service_no, session_no, buses_gone, polled_at, next_poll_in_session, 1 AS slot, eta_1 AS eta, gps_1 AS gps FROM g
    UNION ALL
    SELECT bus_stop_code, service_no, session_no, buses_gone, polled_at, next_poll_in_session, 2, eta_2, gps_2 FROM g
    UNION ALL
    SELECT bus_stop_code, service_no, session_no, buses_gone, polled_at, next_poll_in_session, 3, eta_3, gps_3 FROM g
)
SELECT
    bus_stop_code || '|' || service_no || '|' || CAST(session_no AS VARCHAR) || '|' || CAST(buses_gone + slot AS VARCHAR) AS call_id,
    polled_at, bus_stop_code, service_no, session_no,
    CAST(buses_gone + slot AS BIGINT) AS bus_index,
    CAST(slot AS INTEGER) AS slot,
    eta,
    gps AS is_monitored,
    CAST(CAST(sign(epoch_us(eta) - epoch_us(polled_at))
              * ((abs(epoch_us(eta) - epoch_us(polled_at)) + 3000000) // 6000000) AS DECIMAL(18, 0)) * 0.1
         AS DECIMAL(12, 1)) AS minutes_away,
    next_poll_in_session
FROM u
WHERE eta IS NOT NULL
