-- Stops whose lower-cased name or road contains the lower-cased search words.
WITH req AS (
    SELECT DISTINCT request_id, array_to_string(list_transform(string_split(array_to_string(args, ' '), ''), lambda c: left(lower(c), 1)), '') AS term
    FROM lookup_requests WHERE command = 'find'
)
SELECT q.request_id, s.bus_stop_code, s.stop_name, s.road_name
FROM req q
JOIN stage_stops s
  ON contains(array_to_string(list_transform(string_split(coalesce(s.stop_name, ''), ''), lambda c: left(lower(c), 1)), ''), q.term) OR contains(array_to_string(list_transform(string_split(coalesce(s.road_name, ''), ''), lambda c: left(lower(c), 1)), ''), q.term)
WHERE q.term IS NOT NULL AND length(q.term) > 0
