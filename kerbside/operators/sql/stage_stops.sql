-- Typed BusStops records, names exactly as stored.
SELECT
    payload ->> 'BusStopCode' AS bus_stop_code,
    payload ->> 'Description' AS stop_name,
    payload ->> 'RoadName' AS road_name,
    TRY_CAST(payload ->> 'Latitude' AS DOUBLE) AS latitude,
    TRY_CAST(payload ->> 'Longitude' AS DOUBLE) AS longitude,
    loaded_at
FROM reference_records
WHERE dataset = 'BusStops'
