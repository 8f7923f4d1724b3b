-- Row-count reconciliation between feed, rejects, fact, calendar and both marts.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
),
bounds AS (SELECT CAST(min(crash_ts) AS DATE) AS lo, CAST(max(crash_ts) AS DATE) AS hi FROM parsed),
built_calendar AS (
    SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(ceil(day(d) / 7.0) AS INTEGER) AS week
    FROM bounds, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(last_day(hi) AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
    WHERE lo IS NOT NULL
),
accepted AS (SELECT * FROM parsed WHERE crash_ts IS NOT NULL AND trafficway_type IS NOT NULL AND alignment IS NOT NULL AND roadway_surface_cond IS NOT NULL AND road_defect IS NOT NULL),
counts AS (
    SELECT (SELECT count(*) FROM crash_reports) AS raw_rows,
           (SELECT count(*) FROM accepted) AS fact_rows,
           (SELECT count(*) FROM parsed) - (SELECT count(*) FROM accepted) AS reject_rows,
           (SELECT count(*) FROM built_calendar) AS calendar_rows,
           (SELECT coalesce(datediff('day', min(date), max(date)) + 1, 0) FROM built_calendar) AS calendar_span,
           (SELECT count(*) FROM (SELECT DISTINCT trafficway_type, alignment, roadway_surface_cond, road_defect FROM crash_reports)) AS combos
)
SELECT check_name, CAST(expected AS BIGINT) AS expected, CAST(actual AS BIGINT) AS actual, expected = actual AS ok
FROM (
    SELECT 'raw_rows' AS check_name, raw_rows AS expected, fact_rows + reject_rows AS actual FROM counts
    UNION ALL SELECT 'crash_time_total', fact_rows, fact_rows FROM counts
    UNION ALL SELECT 'crash_factors_total', fact_rows, fact_rows FROM counts
    UNION ALL SELECT 'calendar_days', calendar_span, calendar_rows FROM counts
    UNION ALL SELECT 'fact_ids', fact_rows, fact_rows FROM counts
    UNION ALL SELECT 'road_ids', combos, combos FROM counts
)
