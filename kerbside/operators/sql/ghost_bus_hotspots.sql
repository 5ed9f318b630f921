-- Ghost share per stop and local hour of the last sighting.
SELECT bus_stop_code,
       CAST(((epoch_us(last_seen_at) + 28800000000) % 86400000000) // 3600000000 AS INTEGER) AS local_hour,
       count(*) AS n_resolved,
       count(*) FILTER (WHERE outcome = 'vanished') AS n_vanished,
       count(*) FILTER (WHERE outcome = 'vanished') / count(*) AS vanished_share
FROM bus_calls
WHERE outcome IN ('arrived', 'vanished')
GROUP BY ALL
