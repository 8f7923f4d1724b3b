-- Crashes and deaths per day in the feed and in the warehouse.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
),
feed AS (
    SELECT CAST(crash_ts AS DATE) AS crash_date, count(*) AS n, coalesce(sum(CAST(round(injuries_fatal) AS INTEGER)), 0) AS deaths
    FROM parsed WHERE crash_ts IS NOT NULL AND trafficway_type IS NOT NULL AND alignment IS NOT NULL
      AND roadway_surface_cond IS NOT NULL AND road_defect IS NOT NULL GROUP BY 1
),
loaded AS (SELECT crash_date, count(*) AS n, coalesce(sum(injuries_fatal), 0) AS deaths FROM crash_fact GROUP BY 1)
SELECT coalesce(f.crash_date, l.crash_date) AS crash_date, coalesce(f.n, 0) AS feed_crashes, coalesce(l.n, 0) AS warehouse_crashes,
       CAST(coalesce(f.deaths, 0) AS BIGINT) AS feed_deaths, CAST(coalesce(l.deaths, 0) AS BIGINT) AS warehouse_deaths,
       coalesce(f.n, 0) = coalesce(l.n, 0) AND coalesce(f.deaths, 0) = coalesce(l.deaths, 0) AS up_to_date
FROM feed f FULL JOIN loaded l ON f.crash_date IS NOT DISTINCT FROM l.crash_date
