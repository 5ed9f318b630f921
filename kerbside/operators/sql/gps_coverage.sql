-- Share of predictions with live GPS per stop and slot.
SELECT bus_stop_code, slot, count(*) AS n_predictions,
       avg(CASE WHEN is_monitored THEN 1.0 ELSE 0.0 END) AS gps_share
FROM flatten_arrivals
GROUP BY bus_stop_code, slot
