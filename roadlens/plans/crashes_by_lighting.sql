-- Crashes per lighting_condition, ranked by count (ties: value ascending, NULL first).
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, lighting_condition ASC NULLS FIRST) AS INTEGER) AS rank,
       lighting_condition, crash_count
FROM (SELECT lighting_condition, count(*) AS crash_count FROM crash_reports GROUP BY lighting_condition)
