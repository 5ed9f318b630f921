-- Each call summarised by its last sighting (NULLs kept) and labelled.
WITH c AS (
    SELECT
        call_id, bus_stop_code, service_no, session_no, bus_index,
        min(polled_at) AS first_seen_at,
        max(polled_at) AS last_seen_at,
        count(*) AS n_sightings,
        arg_max_null(eta, polled_at) AS last_eta,
        arg_max_null(is_monitored, polled_at) AS last_was_gps,
        arg_max_null(minutes_away, polled_at) AS last_minutes_away,
        arg_max_null(next_poll_in_session, polled_at) AS next_poll_after_last
    FROM track_observations
    GROUP BY call_id, bus_stop_code, service_no, session_no, bus_index
)
SELECT
    *,
    CASE
        WHEN next_poll_after_last IS NULL THEN 'unknown'
        WHEN epoch_us(last_eta) - epoch_us(next_poll_after_last) <= 60000000 THEN 'arrived'
        ELSE 'vanished'
    END AS outcome,
    CASE WHEN next_poll_after_last IS NOT NULL
          AND epoch_us(last_eta) - epoch_us(next_poll_after_last) <= 60000000 THEN last_eta END AS arrived_at
FROM c
