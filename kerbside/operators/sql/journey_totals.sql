-- Distance and stops per trip and route, one alternative per leg.
WITH v AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip, route, leg ORDER BY ride_km ASC NULLS LAST, service_no, board_sequence, alight_sequence) AS rn
    FROM journey_legs
    WHERE board_sequence IS NOT NULL AND alight_sequence IS NOT NULL AND alight_sequence > board_sequence
)
SELECT trip, route, count(*) AS n_legs, CAST(sum(ride_km) AS DECIMAL(21, 3)) AS total_km,
       CAST(sum(n_stops) AS BIGINT) AS total_stops
FROM v WHERE rn = 1
GROUP BY trip, route
