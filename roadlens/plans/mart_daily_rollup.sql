-- Crash-time mart rolled up per day, with the busiest hour (ties to the smaller hour; NULL only without any other).
WITH joined AS (
    SELECT f.crash_date, c.day_of_week, f.crash_hour, f.injuries_fatal
    FROM crash_fact f JOIN calendar_dim c ON f.crash_date = c.date
), mart AS (
SELECT crash_date, day_of_week, crash_hour, count(*) AS total_crashes,
       count(injuries_fatal) AS total_fatal_injuries, CAST(sum(injuries_fatal) AS BIGINT) AS sum_fatal_injuries
FROM joined GROUP BY crash_date, day_of_week, crash_hour
)
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY crash_date
                                 ORDER BY crash_hour IS NULL, total_crashes DESC, crash_hour) AS pick
    FROM mart
)
SELECT crash_date, day_of_week, CAST(sum(total_crashes) AS BIGINT) AS total_crashes,
       CAST(sum(sum_fatal_injuries) AS BIGINT) AS sum_fatal_injuries,
       max(crash_hour) FILTER (WHERE pick = 1) AS busiest_hour
FROM ranked GROUP BY crash_date, day_of_week
