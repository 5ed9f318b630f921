-- Per poll run: stops attempted, captured with a valid answer, and the sorted missing ones.
WITH k AS (
    SELECT polled_at, bus_stop_code,
           coalesce(bool_or(http_status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
                            AND json_type(body, '$.Services') = 'ARRAY'), false) AS ok
    FROM poll_landing GROUP BY polled_at, bus_stop_code
)
SELECT polled_at, count(*) AS n_attempted, count(*) FILTER (WHERE ok) AS n_captured,
       coalesce(list_sort(list(bus_stop_code) FILTER (WHERE NOT ok)), []) AS missing_stops,
       count(*) FILTER (WHERE NOT ok) = 0 AS is_complete
FROM k GROUP BY polled_at
