-- Outcome shares per stop and service; unknown counts in the denominator.
SELECT
    bus_stop_code, service_no, count(*) AS n_calls,
    avg(CASE WHEN outcome = 'arrived' THEN 1.0 ELSE 0.0 END) AS arrived_share,
    avg(CASE WHEN outcome = 'vanished' THEN 1.0 ELSE 0.0 END) AS vanished_share,
    avg(CASE WHEN outcome = 'unknown' THEN 1.0 ELSE 0.0 END) AS unknown_share
FROM bus_calls
GROUP BY bus_stop_code, service_no
