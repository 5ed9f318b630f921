-- How far each call's predicted arrival moved from first to last sighting.
WITH s AS (
    SELECT call_id, polled_at, eta,
           abs(epoch_us(eta) - epoch_us(lag(eta) OVER (PARTITION BY call_id ORDER BY polled_at))) AS step
    FROM track_observations
),
c AS (
    SELECT call_id, count(*) AS n_sightings, arg_min(eta, polled_at) AS first_eta, arg_max(eta, polled_at) AS last_eta,
           coalesce(max(step), 0) AS max_step
    FROM s GROUP BY call_id
)
SELECT
    call_id, n_sightings, first_eta, last_eta,
    CAST(CAST(sign(epoch_us(last_eta) - epoch_us(first_eta))
              * ((abs(epoch_us(last_eta) - epoch_us(first_eta)) + 3000000) // 6000000) AS DECIMAL(18, 0)) * 0.1
         AS DECIMAL(12, 1)) AS revision_minutes,
    CAST(CAST((max_step + 3000000) // 6000000 AS DECIMAL(18, 0)) * 0.1 AS DECIMAL(12, 1)) AS max_step_minutes
FROM c
