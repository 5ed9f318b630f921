-- The log after the append: stored rows unchanged, plus the earliest landed valid
-- response (ties by the smaller body) of every key not stored yet.
WITH valid AS (
    SELECT polled_at, bus_stop_code, body, landed_at
    FROM poll_landing
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.Services') = 'ARRAY'
),
first AS (
    SELECT polled_at, bus_stop_code, arg_min(body, (landed_at, body)) AS payload
    FROM valid GROUP BY polled_at, bus_stop_code
)
SELECT polled_at, bus_stop_code, payload FROM bus_snapshots
UNION ALL
SELECT f.polled_at, f.bus_stop_code, f.payload
FROM first f
WHERE NOT EXISTS (SELECT 1 FROM bus_snapshots s WHERE s.polled_at = f.polled_at AND s.bus_stop_code = f.bus_stop_code)
