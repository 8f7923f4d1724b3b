-- Crash months before and after the reports received from December 2025 on, and the crashes that these changed.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
),
first_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY crash_record_id ORDER BY
        received_at DESC, crash_date DESC NULLS LAST, traffic_control_device DESC NULLS LAST, weather_condition DESC NULLS LAST, lighting_condition
        DESC NULLS LAST, first_crash_type DESC NULLS LAST, trafficway_type DESC NULLS LAST, alignment DESC NULLS LAST, roadway_surface_cond DESC NULLS
        LAST, road_defect DESC NULLS LAST, crash_type DESC NULLS LAST, intersection_related_i DESC NULLS LAST, damage DESC NULLS LAST,
        prim_contributory_cause DESC NULLS LAST, num_units DESC NULLS LAST, most_severe_injury DESC NULLS LAST, injuries_total DESC NULLS LAST,
        injuries_fatal DESC NULLS LAST, injuries_incapacitating DESC NULLS LAST, injuries_non_incapacitating DESC NULLS LAST,
        injuries_reported_not_evident DESC NULLS LAST, injuries_no_indication DESC NULLS LAST, crash_hour DESC NULLS LAST, crash_day_of_week DESC
        NULLS LAST, crash_month DESC NULLS LAST) AS place
        FROM parsed WHERE received_at < TIMESTAMP '2025-12-01 00:00:00'
    ) WHERE place = 1 AND crash_ts IS NOT NULL AND trafficway_type IS NOT NULL AND alignment IS NOT NULL
      AND roadway_surface_cond IS NOT NULL AND road_defect IS NOT NULL
),
all_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY crash_record_id ORDER BY
        received_at DESC, crash_date DESC NULLS LAST, traffic_control_device DESC NULLS LAST, weather_condition DESC NULLS LAST, lighting_condition
        DESC NULLS LAST, first_crash_type DESC NULLS LAST, trafficway_type DESC NULLS LAST, alignment DESC NULLS LAST, roadway_surface_cond DESC NULLS
        LAST, road_defect DESC NULLS LAST, crash_type DESC NULLS LAST, intersection_related_i DESC NULLS LAST, damage DESC NULLS LAST,
        prim_contributory_cause DESC NULLS LAST, num_units DESC NULLS LAST, most_severe_injury DESC NULLS LAST, injuries_total DESC NULLS LAST,
        injuries_fatal DESC NULLS LAST, injuries_incapacitating DESC NULLS LAST, injuries_non_incapacitating DESC NULLS LAST,
        injuries_reported_not_evident DESC NULLS LAST, injuries_no_indication DESC NULLS LAST, crash_hour DESC NULLS LAST, crash_day_of_week DESC
        NULLS LAST, crash_month DESC NULLS LAST) AS place
        FROM parsed
    ) WHERE place = 1 AND crash_ts IS NOT NULL AND trafficway_type IS NOT NULL AND alignment IS NOT NULL
      AND roadway_surface_cond IS NOT NULL AND road_defect IS NOT NULL
),
b AS (
    SELECT crash_record_id, CAST(date_trunc('month', crash_ts) AS DATE) AS month,
           row(CAST(crash_ts AS DATE), crash_hour, traffic_control_device, weather_condition, lighting_condition, first_crash_type, crash_type,
               intersection_related_i, damage, prim_contributory_cause, num_units, most_severe_injury, trafficway_type, alignment,
               roadway_surface_cond, road_defect, CAST(round(injuries_total) AS INTEGER), CAST(round(injuries_fatal) AS INTEGER),
               CAST(round(injuries_incapacitating) AS INTEGER), CAST(round(injuries_non_incapacitating) AS INTEGER),
               CAST(round(injuries_reported_not_evident) AS INTEGER), CAST(round(injuries_no_indication) AS INTEGER)) AS content
    FROM first_latest
),
a AS (
    SELECT crash_record_id, CAST(date_trunc('month', crash_ts) AS DATE) AS month,
           row(CAST(crash_ts AS DATE), crash_hour, traffic_control_device, weather_condition, lighting_condition, first_crash_type, crash_type,
               intersection_related_i, damage, prim_contributory_cause, num_units, most_severe_injury, trafficway_type, alignment,
               roadway_surface_cond, road_defect, CAST(round(injuries_total) AS INTEGER), CAST(round(injuries_fatal) AS INTEGER),
               CAST(round(injuries_incapacitating) AS INTEGER), CAST(round(injuries_non_incapacitating) AS INTEGER),
               CAST(round(injuries_reported_not_evident) AS INTEGER), CAST(round(injuries_no_indication) AS INTEGER)) AS content
    FROM all_latest
),
changed AS (
    SELECT b.month AS old_month, a.month AS new_month, crash_record_id FROM b FULL JOIN a USING (crash_record_id)
    WHERE b.content IS DISTINCT FROM a.content
),
touched AS (
    SELECT month, count(DISTINCT crash_record_id) AS n
    FROM (SELECT old_month AS month, crash_record_id FROM changed UNION ALL SELECT new_month, crash_record_id FROM changed)
    WHERE month IS NOT NULL GROUP BY month
),
months AS (SELECT month FROM a UNION SELECT month FROM b)
SELECT month, (SELECT count(*) FROM b WHERE b.month = months.month) AS crashes_before,
       (SELECT count(*) FROM a WHERE a.month = months.month) AS crashes_after,
       coalesce(n, 0) AS changed_crashes, coalesce(n, 0) > 0 AS rewritten
FROM months LEFT JOIN touched USING (month)
