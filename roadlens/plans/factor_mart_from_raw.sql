-- Contributing-factor mart over accepted feed rows.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
),
accepted AS (
    SELECT CAST(crash_ts AS DATE) AS crash_date, CAST(dayofweek(crash_ts) + 1 AS INTEGER) AS day_of_week, crash_hour,
           prim_contributory_cause, weather_condition, road_defect,
           CAST(round(injuries_fatal) AS INTEGER) AS injuries_fatal,
           CAST(round(injuries_incapacitating) AS INTEGER) AS injuries_incapacitating,
           CAST(round(injuries_non_incapacitating) AS INTEGER) AS injuries_non_incapacitating,
           CAST(round(injuries_reported_not_evident) AS INTEGER) AS injuries_reported_not_evident,
           CAST(round(injuries_no_indication) AS INTEGER) AS injuries_no_indication
    FROM parsed
    WHERE crash_ts IS NOT NULL AND trafficway_type IS NOT NULL AND alignment IS NOT NULL
      AND roadway_surface_cond IS NOT NULL AND road_defect IS NOT NULL
)
SELECT prim_contributory_cause, weather_condition, road_defect, count(*) AS total_crashes,
       avg(injuries_fatal) AS avg_fatal_injuries, CAST(sum(injuries_fatal) AS BIGINT) AS sum_fatal_injuries,
       CAST(sum(injuries_incapacitating) AS BIGINT) AS total_injuries_incapacitating,
       CAST(sum(injuries_non_incapacitating) AS BIGINT) AS total_injuries_non_incapacitating,
       CAST(sum(injuries_reported_not_evident) AS BIGINT) AS total_injuries_reported_not_evident,
       CAST(sum(injuries_no_indication) AS BIGINT) AS total_injuries_no_indication
FROM accepted GROUP BY prim_contributory_cause, weather_condition, road_defect
