-- Typed feed rows with the parsed crash time and its date.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
)
SELECT crash_record_id, crash_date, crash_ts, CAST(crash_ts AS DATE) AS crash_day, crash_hour, crash_day_of_week,
       crash_month, received_at, road_defect, prim_contributory_cause, injuries_fatal,
       traffic_control_device, weather_condition, lighting_condition, first_crash_type, trafficway_type,
       alignment, roadway_surface_cond, crash_type, intersection_related_i, damage, num_units,
       most_severe_injury, injuries_total, injuries_incapacitating, injuries_non_incapacitating,
       injuries_reported_not_evident, injuries_no_indication, CAST(year(crash_ts) AS INTEGER) AS crash_year
FROM parsed
