-- Feed rows the fact leaves out, with the reason.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
)
SELECT crash_record_id, crash_date, received_at,
       CASE WHEN crash_ts IS NULL THEN 'bad_date' ELSE 'null_road_attribute' END AS reason
FROM parsed
WHERE crash_ts IS NULL OR trafficway_type IS NULL OR alignment IS NULL
   OR roadway_surface_cond IS NULL OR road_defect IS NULL
