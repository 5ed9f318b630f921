-- Typed BusRoutes records; '-' first or last bus becomes NULL.
SELECT
    payload ->> 'ServiceNo' AS service_no,
    TRY_CAST(payload ->> 'Direction' AS INTEGER) AS direction,
    TRY_CAST(payload ->> 'StopSequence' AS INTEGER) AS stop_sequence,
    payload ->> 'BusStopCode' AS bus_stop_code,
    payload ->> 'Operator' AS operator,
    TRY_CAST(payload ->> 'Distance' AS DECIMAL(10, 3)) AS distance_km,
    nullif(payload ->> 'WD_FirstBus', '-') AS weekday_first_bus,
    nullif(payload ->> 'WD_LastBus', '-') AS weekday_last_bus,
    loaded_at
FROM reference_records
WHERE dataset = 'BusRoutes'
