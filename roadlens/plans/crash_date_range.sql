-- First and last parsed crash date, and rows without a usable date.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
)
SELECT CAST(min(crash_ts) AS DATE) AS min_date, CAST(max(crash_ts) AS DATE) AS max_date,
       count(*) FILTER (WHERE crash_ts IS NULL) AS unparsed_rows
FROM parsed
