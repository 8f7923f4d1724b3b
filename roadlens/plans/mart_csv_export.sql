-- The crash-time mart as CSV text fields (NULL stays empty, read back as NULL).
WITH joined AS (
    SELECT f.crash_date, c.day_of_week, f.crash_hour, f.injuries_fatal
    FROM crash_fact f JOIN calendar_dim c ON f.crash_date = c.date
), mart AS (
SELECT crash_date, day_of_week, crash_hour, count(*) AS total_crashes,
       count(injuries_fatal) AS total_fatal_injuries, CAST(sum(injuries_fatal) AS BIGINT) AS sum_fatal_injuries
FROM joined GROUP BY crash_date, day_of_week, crash_hour
)
SELECT strftime(crash_date, '%Y-%m-%d') AS crash_date, CAST(day_of_week AS VARCHAR) AS day_of_week,
       CAST(crash_hour AS VARCHAR) AS crash_hour, CAST(total_crashes AS VARCHAR) AS total_crashes,
       CAST(total_fatal_injuries AS VARCHAR) AS total_fatal_injuries, CAST(sum_fatal_injuries AS VARCHAR) AS sum_fatal_injuries
FROM mart
