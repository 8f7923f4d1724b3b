-- Crashes per stored (weekday, hour) with the share of all rows.
SELECT crash_day_of_week, crash_hour, count(*) AS count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM crash_reports) * 100 AS share
FROM crash_reports GROUP BY crash_day_of_week, crash_hour
