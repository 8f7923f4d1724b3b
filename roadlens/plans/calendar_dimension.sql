-- Gap-free calendar over the months of all parsed crash dates.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
),
bounds AS (SELECT CAST(min(crash_ts) AS DATE) AS lo, CAST(max(crash_ts) AS DATE) AS hi FROM parsed),
days AS (
    SELECT CAST(d AS DATE) AS date
    FROM bounds, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(last_day(hi) AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
    WHERE lo IS NOT NULL
),
calendar AS (
    SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(ceil(day(date) / 7.0) AS INTEGER) AS week
    FROM days
)
SELECT * FROM calendar
