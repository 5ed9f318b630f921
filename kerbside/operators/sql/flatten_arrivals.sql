-- One typed row per predicted bus: services unnested, three slots unpivoted,
-- blank ETAs dropped, sentinels nulled, minutes rounded half away from zero.
WITH services AS (
    SELECT s.polled_at, s.bus_stop_code, unnest(json_extract(s.payload, '$.Services[*]')) AS svc
    FROM bus_snapshots s
),
slots AS (
    SELECT polled_at, bus_stop_code, svc, unnest([1, 2, 3]) AS slot FROM services
),
buses AS (
    SELECT
        polled_at, bus_stop_code, svc ->> 'ServiceNo' AS service_no, svc ->> 'Operator' AS operator, slot,
        CASE slot WHEN 1 THEN svc -> 'NextBus' WHEN 2 THEN svc -> 'NextBus2' ELSE svc -> 'NextBus3' END AS bus
    FROM slots
),
typed AS (
    SELECT *, TRY_CAST(bus ->> 'EstimatedArrival' AS TIMESTAMPTZ) AS eta
    FROM buses
    WHERE bus ->> 'EstimatedArrival' IS NOT NULL AND trim(bus ->> 'EstimatedArrival') <> ''
)
SELECT
    polled_at,
    bus_stop_code,
    service_no,
    CAST(slot AS INTEGER) AS slot,
    operator,
    eta AS estimated_arrival,
    CAST(CAST(sign(epoch_us(eta) - epoch_us(polled_at))
              * ((abs(epoch_us(eta) - epoch_us(polled_at)) + 3000000) // 6000000) AS DECIMAL(18, 0)) * 0.1
         AS DECIMAL(12, 1)) AS minutes_away,
    TRY_CAST(bus ->> 'Monitored' AS DOUBLE) = 1 AS is_monitored,
    TRY_CAST(nullif(nullif(bus ->> 'Latitude', ''), '0.0') AS DOUBLE) AS latitude,
    TRY_CAST(nullif(nullif(bus ->> 'Longitude', ''), '0.0') AS DOUBLE) AS longitude,
    nullif(bus ->> 'Load', '') AS crowd_level,
    nullif(bus ->> 'Type', '') AS bus_type,
    (bus ->> 'Feature') = 'WAB' AS is_wheelchair_ok,
    nullif(bus ->> 'OriginCode', '') AS origin_code,
    nullif(bus ->> 'DestinationCode', '') AS destination_code,
    TRY_CAST(nullif(bus ->> 'VisitNumber', '') AS SMALLINT) AS visit_number
FROM typed
