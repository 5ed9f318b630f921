-- Each headway at local time (UTC+8), with weekday flag, period and scheduled maximum gap.
WITH t AS (
    SELECT
        h.*,
        make_timestamp(epoch_us(h.arrived_at) + 28800000000) AS arrived_at_local,
        (epoch_us(h.arrived_at) + 28800000000) % 86400000000 AS tod,
        d.direction
    FROM headways h
    LEFT JOIN stop_directions d ON d.service_no = h.service_no AND d.bus_stop_code = h.bus_stop_code
),
p AS (
    SELECT
        *,
        CASE
            WHEN tod BETWEEN 23400000000 AND 30600000000 THEN 'AM peak'
            WHEN tod BETWEEN 30660000000 AND 61140000000 THEN 'AM off-peak'
            WHEN tod BETWEEN 61200000000 AND 68400000000 THEN 'PM peak'
            ELSE 'PM off-peak'
        END AS period
    FROM t
),
s AS (
    SELECT service_no, direction,
           max(am_peak_freq_max) AS am_peak_freq_max, max(am_offpeak_freq_max) AS am_offpeak_freq_max,
           max(pm_peak_freq_max) AS pm_peak_freq_max, max(pm_offpeak_freq_max) AS pm_offpeak_freq_max
    FROM stage_services
    GROUP BY service_no, direction
)
SELECT
    p.bus_stop_code, p.service_no, p.session_no, p.bus_index, p.arrived_at, p.arrived_at_local,
    p.previous_arrived_at, p.headway_minutes,
    isodow(p.arrived_at_local) <= 5 AS is_weekday,
    p.period,
    CAST(CASE p.period
        WHEN 'AM peak' THEN s.am_peak_freq_max
        WHEN 'AM off-peak' THEN s.am_offpeak_freq_max
        WHEN 'PM peak' THEN s.pm_peak_freq_max
        ELSE s.pm_offpeak_freq_max
    END AS INTEGER) AS scheduled_max_minutes
FROM p
LEFT JOIN s ON s.service_no = p.service_no AND s.direction = p.direction
