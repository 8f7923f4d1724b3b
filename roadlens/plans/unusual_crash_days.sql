-- Each day's crashes against the mean of the same weekday in the eight weeks before.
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
),
counts AS (SELECT CAST(crash_ts AS DATE) AS date, count(*) AS n FROM parsed WHERE crash_ts IS NOT NULL GROUP BY 1),
filled AS (SELECT c.date, c.day_of_week, coalesce(n.n, 0) AS count FROM calendar c LEFT JOIN counts n USING (date)),
means AS (
    SELECT d.date, any_value(d.day_of_week) AS day_of_week, any_value(d.count) AS count, avg(e.count) AS expected
    FROM filled d JOIN filled e ON date_diff('day', e.date, d.date) IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY d.date HAVING count(*) = 8
)
SELECT date, day_of_week, count, expected, CASE WHEN expected > 0 THEN (count - expected) / sqrt(expected) END AS deviation,
       CASE WHEN expected > 0 THEN abs((count - expected) / sqrt(expected)) > 3 END AS unusual
FROM means
