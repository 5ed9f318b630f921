-- Landed responses set aside, with the first failed rule.
WITH r AS (
    SELECT *,
        CASE
            WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
            WHEN coalesce(json_type(body, '$.Services'), '') <> 'ARRAY' THEN 'no_services'
        END AS reason
    FROM poll_landing
)
SELECT polled_at, bus_stop_code, http_status, reason, landed_at FROM r WHERE reason IS NOT NULL
