-- Bunched headways and whether the next gap in the session exceeds its schedule.
WITH n AS (
    SELECT
        *,
        lead(headway_minutes) OVER w AS next_headway_minutes,
        lead(scheduled_max_minutes) OVER w AS next_schedule
    FROM headways_vs_schedule
    WINDOW w AS (PARTITION BY bus_stop_code, service_no, session_no ORDER BY arrived_at, bus_index)
)
SELECT
    bus_stop_code, service_no, session_no, bus_index, arrived_at, headway_minutes,
    headway_minutes <= 2.0 AS is_bunched,
    next_headway_minutes,
    next_headway_minutes > next_schedule AS next_exceeds_schedule
FROM n
