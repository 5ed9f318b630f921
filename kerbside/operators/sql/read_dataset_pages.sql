-- One row per record of the latest landing of each page.
WITH p AS (
    SELECT dataset, page_skip, arg_max(body, (fetched_at, body)) AS body
    FROM reference_pages GROUP BY dataset, page_skip
),
e AS (
    SELECT dataset, page_skip, unnest(json_extract(body, '$.value[*]')) AS record,
           generate_subscripts(json_extract(body, '$.value[*]'), 1) - 1 AS position
    FROM p
)
SELECT dataset, page_skip, CAST(position AS INTEGER) AS position, CAST(record AS VARCHAR) AS record FROM e
