-- Typed services.  Each frequency text becomes its two ends once, then the texts of a service
-- come side by side.
WITH services AS (
    SELECT row_number() OVER () AS n, payload, loaded_at FROM reference_records WHERE dataset = 'BusServices'
),
texts AS (
    SELECT n, field, payload ->> field AS text
    FROM services, unnest(['AM_Peak_Freq', 'AM_Offpeak_Freq', 'PM_Peak_Freq', 'PM_Offpeak_Freq']) AS f(field)
),
bounds AS (
    SELECT n, field, [TRY_CAST(x AS INTEGER) FOR x IN string_split(text, '-')] AS ends
    FROM texts
    WHERE text NOT IN ('', '-', '00-00')
)
SELECT s.payload ->> 'ServiceNo' AS service_no, TRY_CAST(s.payload ->> 'Direction' AS INTEGER) AS direction,
       s.payload ->> 'Operator' AS operator, s.payload ->> 'Category' AS category,
       s.payload ->> 'OriginCode' AS origin_code, s.payload ->> 'DestinationCode' AS destination_code,
       max(ends[1]) FILTER (WHERE field = 'AM_Peak_Freq') AS am_peak_freq_min,
       max(coalesce(ends[2], ends[1])) FILTER (WHERE field = 'AM_Peak_Freq') AS am_peak_freq_max,
       max(ends[1]) FILTER (WHERE field = 'AM_Offpeak_Freq') AS am_offpeak_freq_min,
       max(coalesce(ends[2], ends[1])) FILTER (WHERE field = 'AM_Offpeak_Freq') AS am_offpeak_freq_max,
       max(ends[1]) FILTER (WHERE field = 'PM_Peak_Freq') AS pm_peak_freq_min,
       max(coalesce(ends[2], ends[1])) FILTER (WHERE field = 'PM_Peak_Freq') AS pm_peak_freq_max,
       max(ends[1]) FILTER (WHERE field = 'PM_Offpeak_Freq') AS pm_offpeak_freq_min,
       max(coalesce(ends[2], ends[1])) FILTER (WHERE field = 'PM_Offpeak_Freq') AS pm_offpeak_freq_max,
       s.loaded_at
FROM services s LEFT JOIN bounds USING (n)
GROUP BY s.n, s.payload, s.loaded_at
