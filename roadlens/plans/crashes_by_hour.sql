-- Crashes per stored hour.
SELECT crash_hour, count(*) AS count FROM crash_reports GROUP BY crash_hour
