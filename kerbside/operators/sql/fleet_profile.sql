-- Vehicle mix per service.
SELECT
    service_no, count(*) AS n_predictions,
    avg(CASE WHEN is_wheelchair_ok IS NULL THEN NULL WHEN is_wheelchair_ok THEN 1.0 ELSE 0.0 END) AS wab_share,
    avg(CASE WHEN bus_type IS NULL THEN NULL WHEN bus_type = 'SD' THEN 1.0 ELSE 0.0 END) AS sd_share,
    avg(CASE WHEN bus_type IS NULL THEN NULL WHEN bus_type = 'DD' THEN 1.0 ELSE 0.0 END) AS dd_share,
    avg(CASE WHEN bus_type IS NULL THEN NULL WHEN bus_type = 'BD' THEN 1.0 ELSE 0.0 END) AS bd_share,
    count(*) FILTER (WHERE bus_type IS NULL) AS n_unknown_type
FROM flatten_arrivals
GROUP BY service_no
