-- How many buses left a queue between two polls: the shift that moves the others least.
WITH pairs AS (
    SELECT bus_stop_code, service_no, polled_at, shift,
           abs(epoch_us([eta_1, eta_2, eta_3][slot]) - epoch_us([prev_eta_1, prev_eta_2, prev_eta_3][slot + shift])) AS apart
    FROM pivot_polls, unnest(range(0, 3)) AS s(shift), unnest(range(1, 4)) AS t(slot)
    WHERE slot + shift <= 3
),
means AS (
    SELECT bus_stop_code, service_no, polled_at, shift, sum(apart) / count(apart) / 1e6 AS cost,
           row_number() OVER (PARTITION BY bus_stop_code, service_no, polled_at ORDER BY sum(apart) * (6 // count(apart)), shift) AS place
    FROM pairs
    WHERE apart IS NOT NULL
    GROUP BY bus_stop_code, service_no, polled_at, shift
),
chosen AS (
    SELECT bus_stop_code, service_no, polled_at, map_from_entries(list((shift, cost))) AS cost,
           CAST(min(shift) FILTER (WHERE place = 1) AS INTEGER) AS shift
    FROM means
    GROUP BY bus_stop_code, service_no, polled_at
)
SELECT p.bus_stop_code, p.service_no, p.polled_at, c.cost[0] AS cost_0, c.cost[1] AS cost_1, c.cost[2] AS cost_2, c.shift,
       p.prev_polled_at, p.next_polled_at, p.eta_1, p.eta_2, p.eta_3, p.gps_1, p.gps_2, p.gps_3
FROM pivot_polls p
LEFT JOIN chosen c ON c.bus_stop_code = p.bus_stop_code AND c.service_no IS NOT DISTINCT FROM p.service_no AND c.polled_at = p.polled_at
