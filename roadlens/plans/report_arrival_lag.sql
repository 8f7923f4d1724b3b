-- Reports per crash year and arrival-lag band (days from crash date to receiving date, UTC).
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                   THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
), lagged AS (
    SELECT CAST(year(crash_ts) AS INTEGER) AS year,
           CAST(datediff('day', CAST(crash_ts AS DATE), CAST(received_at AS DATE)) AS INTEGER) AS lag
    FROM parsed
)
SELECT year, count(*) AS reports,
       count(*) FILTER (WHERE lag <= -1) AS received_before_crash,
       count(*) FILTER (WHERE lag BETWEEN 0 AND 1) AS within_1_day,
       count(*) FILTER (WHERE lag BETWEEN 2 AND 30) AS within_30_days,
       count(*) FILTER (WHERE lag BETWEEN 31 AND 180) AS within_180_days,
       count(*) FILTER (WHERE lag >= 181) AS after_180_days,
       max(lag) AS max_lag_days
FROM lagged GROUP BY year
