-- Crashes, fatal crashes and deaths per month of the parsed crash date.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                   THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
)
SELECT strftime(crash_ts, '%Y-%m') AS year_month, count(*) AS crash_count,
       count(*) FILTER (WHERE injuries_fatal > 0) AS fatal_crash_count, sum(injuries_fatal) AS fatalities
FROM parsed GROUP BY 1
