-- Per dataset of the replaced table or the download: replaced flag, records, load time.
WITH t AS (SELECT dataset, count(*) AS n, max(loaded_at) AS loaded_at FROM replace_reference GROUP BY dataset),
down AS (SELECT DISTINCT dataset FROM reference_pages)
SELECT coalesce(t.dataset, d.dataset) AS dataset, d.dataset IS NOT NULL AS replaced,
       CAST(coalesce(t.n, 0) AS BIGINT) AS n_records, t.loaded_at
FROM t FULL OUTER JOIN down d ON d.dataset = t.dataset
