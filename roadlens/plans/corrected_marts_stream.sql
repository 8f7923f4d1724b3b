-- Contributing-factor mart over the latest report of each crash.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
),
latest AS (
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
)
SELECT prim_contributory_cause, weather_condition, road_defect, count(*) AS total_crashes,
           avg(CAST(round(injuries_fatal) AS INTEGER)) AS avg_fatal_injuries,
           CAST(sum(CAST(round(injuries_fatal) AS INTEGER)) AS BIGINT) AS sum_fatal_injuries,
           CAST(sum(CAST(round(injuries_incapacitating) AS INTEGER)) AS BIGINT) AS total_injuries_incapacitating,
           CAST(sum(CAST(round(injuries_non_incapacitating) AS INTEGER)) AS BIGINT) AS total_injuries_non_incapacitating,
           CAST(sum(CAST(round(injuries_reported_not_evident) AS INTEGER)) AS BIGINT) AS total_injuries_reported_not_evident,
           CAST(sum(CAST(round(injuries_no_indication) AS INTEGER)) AS BIGINT) AS total_injuries_no_indication
    FROM latest GROUP BY ALL
