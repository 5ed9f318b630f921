-- Stored datasets without a landed page, plus the page records of downloaded datasets.
WITH down AS (SELECT DISTINCT dataset FROM reference_pages),
stamp AS (SELECT max(fetched_at) AS t FROM reference_pages)
SELECT r.dataset, r.loaded_at, r.payload
FROM reference_records r
WHERE r.dataset NOT IN (SELECT dataset FROM down)
UNION ALL
SELECT p.dataset, stamp.t AS loaded_at, p.record AS payload
FROM read_dataset_pages p, stamp
