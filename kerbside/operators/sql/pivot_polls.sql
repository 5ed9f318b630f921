-- The board of each poll of a service at a stop, beside the polls before and after it.
WITH slots AS (
    SELECT bus_stop_code, service_no, polled_at, slot, max(estimated_arrival) AS eta, bool_or(is_monitored) AS gps
    FROM flatten_arrivals
    GROUP BY ALL
),
boards AS (
    SELECT bus_stop_code, service_no, polled_at,
           map_from_entries(list((slot, eta))) AS eta, map_from_entries(list((slot, gps))) AS gps
    FROM slots
    GROUP BY ALL
),
times AS (
    SELECT bus_stop_code, service_no, list_sort(list(polled_at)) AS polls FROM boards GROUP BY ALL
),
steps AS (
    SELECT bus_stop_code, service_no, polls[i] AS polled_at,
           CASE WHEN i > 1 THEN polls[i - 1] END AS prev_polled_at, polls[i + 1] AS next_polled_at
    FROM times, unnest(range(1, len(polls) + 1)) AS step(i)
)
SELECT s.bus_stop_code, s.service_no, s.polled_at,
       now.eta[1] AS eta_1, now.eta[2] AS eta_2, now.eta[3] AS eta_3,
       now.gps[1] AS gps_1, now.gps[2] AS gps_2, now.gps[3] AS gps_3,
       s.prev_polled_at, s.next_polled_at,
       before.eta[1] AS prev_eta_1, before.eta[2] AS prev_eta_2, before.eta[3] AS prev_eta_3
FROM steps s
JOIN boards now ON now.bus_stop_code = s.bus_stop_code AND now.service_no IS NOT DISTINCT FROM s.service_no AND now.polled_at = s.polled_at
LEFT JOIN boards before ON before.bus_stop_code = s.bus_stop_code AND before.service_no IS NOT DISTINCT FROM s.service_no AND before.polled_at = s.prev_polled_at
