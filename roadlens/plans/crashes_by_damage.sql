-- Crashes per damage, ranked by count (ties: value ascending, NULL first).
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, damage ASC NULLS FIRST) AS INTEGER) AS rank,
       damage, crash_count
FROM (SELECT damage, count(*) AS crash_count FROM crash_reports GROUP BY damage)
