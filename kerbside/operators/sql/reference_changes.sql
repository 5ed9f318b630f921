-- Keys added, removed or changed by the download, records compared as JSON values.
WITH down AS (SELECT DISTINCT dataset FROM reference_pages),
old AS (SELECT dataset, payload AS rec FROM reference_records WHERE dataset IN (SELECT dataset FROM down)),
new AS (SELECT dataset, record AS rec FROM read_dataset_pages),
keyed AS (
    SELECT side, dataset,
           CASE dataset
               WHEN 'BusStops' THEN rec ->> 'BusStopCode'
               WHEN 'BusServices' THEN concat_ws('|', rec ->> 'ServiceNo', rec ->> 'Direction')
               WHEN 'BusRoutes' THEN concat_ws('|', rec ->> 'ServiceNo', rec ->> 'Direction', rec ->> 'StopSequence')
           END AS record_key,
           array_to_string(list_sort(list_transform(json_keys(rec), lambda k: k || '=' || coalesce(rec ->> k, '\N'))), chr(1)) AS v
    FROM (SELECT 'old' AS side, * FROM old UNION ALL SELECT 'new', * FROM new)
),
sets AS (
    SELECT dataset, record_key,
           list_sort(list(DISTINCT v) FILTER (WHERE side = 'old')) AS o,
           list_sort(list(DISTINCT v) FILTER (WHERE side = 'new')) AS n
    FROM keyed WHERE record_key IS NOT NULL GROUP BY dataset, record_key
)
SELECT dataset, record_key,
       CASE WHEN o IS NULL OR len(o) = 0 THEN 'added' WHEN n IS NULL OR len(n) = 0 THEN 'removed' ELSE 'changed' END AS change
FROM sets
WHERE o IS NULL OR n IS NULL OR len(o) = 0 OR len(n) = 0 OR o <> n
