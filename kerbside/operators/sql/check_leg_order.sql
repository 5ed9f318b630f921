-- Legs with an unserved stop or alighting at or before boarding.
SELECT trip, route, leg, service_no, direction, board_stop, alight_stop, board_sequence, alight_sequence
FROM journey_legs
WHERE board_sequence IS NULL OR alight_sequence IS NULL OR alight_sequence <= board_sequence
