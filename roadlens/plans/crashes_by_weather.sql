-- Crashes per weather_condition, ranked by count (ties: value ascending, NULL first).
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, weather_condition ASC NULLS FIRST) AS INTEGER) AS rank,
       weather_condition, crash_count
FROM (SELECT weather_condition, count(*) AS crash_count FROM crash_reports GROUP BY weather_condition)
