-- Staged rows per snapshot against non-empty slots counted straight from the payload.
WITH raw AS (
    SELECT s.bus_stop_code, s.polled_at,
           coalesce((SELECT sum((coalesce(trim(e ->> '$.NextBus.EstimatedArrival'), '') <> '')::INT
                               + (coalesce(trim(e ->> '$.NextBus2.EstimatedArrival'), '') <> '')::INT
                               + (coalesce(trim(e ->> '$.NextBus3.EstimatedArrival'), '') <> '')::INT)
                     FROM (SELECT unnest(json_extract(s.payload, '$.Services[*]')) AS e)), 0) AS n_raw
    FROM bus_snapshots s
),
staged AS (SELECT bus_stop_code, polled_at, count(*) AS n_staged FROM flatten_arrivals GROUP BY ALL)
SELECT coalesce(r.polled_at, t.polled_at) AS polled_at, coalesce(r.bus_stop_code, t.bus_stop_code) AS bus_stop_code,
       CAST(coalesce(r.n_raw, 0) AS BIGINT) AS n_raw, CAST(coalesce(t.n_staged, 0) AS BIGINT) AS n_staged,
       coalesce(r.n_raw, 0) = coalesce(t.n_staged, 0) AS matches
FROM raw r FULL OUTER JOIN staged t ON t.bus_stop_code = r.bus_stop_code AND t.polled_at = r.polled_at
