-- Load codes per service and local hour, with shares summing to one.
WITH c AS (
    SELECT service_no,
           CAST(((epoch_us(polled_at) + 28800000000) % 86400000000) // 3600000000 AS INTEGER) AS local_hour,
           crowd_level, count(*) AS n_predictions
    FROM flatten_arrivals GROUP BY ALL
)
SELECT *, n_predictions / sum(n_predictions) OVER (PARTITION BY service_no, local_hour) AS share FROM c
