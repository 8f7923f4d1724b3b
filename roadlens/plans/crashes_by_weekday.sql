-- Crashes per stored weekday.
SELECT crash_day_of_week, count(*) AS count FROM crash_reports GROUP BY crash_day_of_week
