-- One line per distinct request: its kind and how many result rows it got.
WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, command, args FROM lookup_requests ORDER BY request_id
),
kinds AS (
    SELECT request_id, command,
           CASE WHEN command = 'explore' AND len(args) = 1 THEN 'listing'
                WHEN command = 'explore' AND len(args) = 2 THEN 'direct'
                WHEN command = 'find' AND length(array_to_string(args, ' ')) > 0 THEN 'search'
                ELSE 'usage' END AS kind
    FROM req
),
n AS (
    SELECT request_id, count(*) AS c FROM (
        SELECT request_id FROM route_listing UNION ALL SELECT request_id FROM direct_services
        UNION ALL SELECT request_id FROM search_stops) GROUP BY request_id
)
SELECT k.request_id, k.command, k.kind,
       CAST(CASE WHEN k.kind = 'usage' THEN 0 ELSE coalesce(n.c, 0) END AS BIGINT) AS n_results
FROM kinds k LEFT JOIN n ON n.request_id = k.request_id
