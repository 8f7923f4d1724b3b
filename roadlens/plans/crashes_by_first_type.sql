-- Crashes per first_crash_type, ranked by count (ties: value ascending, NULL first).
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, first_crash_type ASC NULLS FIRST) AS INTEGER) AS rank,
       first_crash_type, crash_count
FROM (SELECT first_crash_type, count(*) AS crash_count FROM crash_reports GROUP BY first_crash_type)
