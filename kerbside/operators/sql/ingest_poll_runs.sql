-- Per poll run: stops attempted, newly loaded, already stored, and rejected.
WITH k AS (
    SELECT polled_at, bus_stop_code,
           bool_or(http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.Services') = 'ARRAY') AS has_valid
    FROM poll_landing GROUP BY polled_at, bus_stop_code
),
s AS (
    SELECT k.*, EXISTS (SELECT 1 FROM bus_snapshots b
                        WHERE b.polled_at = k.polled_at AND b.bus_stop_code = k.bus_stop_code) AS was_stored
    FROM k
)
SELECT polled_at, count(*) AS n_attempted,
       count(*) FILTER (WHERE coalesce(has_valid, false) AND NOT was_stored) AS n_loaded,
       count(*) FILTER (WHERE coalesce(has_valid, false) AND was_stored) AS n_already_stored,
       count(*) FILTER (WHERE NOT coalesce(has_valid, false)) AS n_rejected
FROM s GROUP BY polled_at
