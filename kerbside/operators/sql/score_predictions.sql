-- Every prediction against its call's inferred arrival; the last sighting is never scored.
SELECT
    o.call_id, o.polled_at, o.bus_stop_code, o.service_no, o.slot,
    o.eta AS predicted_arrival, o.minutes_away, o.is_monitored, c.outcome, c.arrived_at,
    o.polled_at = c.last_seen_at AS is_ground_truth,
    CASE WHEN o.polled_at < c.last_seen_at THEN
        CAST(CAST(sign(epoch_us(c.arrived_at) - epoch_us(o.eta))
                  * ((abs(epoch_us(c.arrived_at) - epoch_us(o.eta)) + 3000000) // 6000000) AS DECIMAL(18, 0)) * 0.1
             AS DECIMAL(12, 1))
    END AS error_minutes,
    CASE
        WHEN o.minutes_away < 3 THEN '0-3 min'
        WHEN o.minutes_away < 6 THEN '3-6 min'
        WHEN o.minutes_away < 10 THEN '6-10 min'
        WHEN o.minutes_away < 15 THEN '10-15 min'
        ELSE '15+ min'
    END AS horizon
FROM track_observations o
JOIN bus_calls c ON c.call_id = o.call_id
