-- Minutes since the previous arrived bus of the same stop, service and session.
WITH a AS (
    SELECT
        bus_stop_code, service_no, session_no, bus_index, arrived_at,
        lag(arrived_at) OVER (PARTITION BY bus_stop_code, service_no, session_no ORDER BY arrived_at, bus_index)
            AS previous_arrived_at
    FROM bus_calls
    WHERE outcome = 'arrived'
)
SELECT
    *,
    CAST(CAST(sign(epoch_us(arrived_at) - epoch_us(previous_arrived_at))
              * ((abs(epoch_us(arrived_at) - epoch_us(previous_arrived_at)) + 3000000) // 6000000) AS DECIMAL(18, 0)) * 0.1
         AS DECIMAL(12, 1)) AS headway_minutes
FROM a
WHERE previous_arrived_at IS NOT NULL
