-- Landed responses with status 200 whose body is a JSON object holding a Services array.
SELECT polled_at, bus_stop_code, body AS payload, landed_at
FROM poll_landing
WHERE http_status = 200
  AND json_valid(body)
  AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.Services') = 'ARRAY'
