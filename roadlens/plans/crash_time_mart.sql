-- Crash-time mart from the warehouse fact and calendar.
WITH joined AS (
    SELECT f.crash_date, c.day_of_week, f.crash_hour, f.injuries_fatal
    FROM crash_fact f JOIN calendar_dim c ON f.crash_date = c.date
)
SELECT crash_date, day_of_week, crash_hour, count(*) AS total_crashes,
       count(injuries_fatal) AS total_fatal_injuries, CAST(sum(injuries_fatal) AS BIGINT) AS sum_fatal_injuries
FROM joined GROUP BY crash_date, day_of_week, crash_hour
