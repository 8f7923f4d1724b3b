-- Crash count and deaths per first collision type, most frequent first.
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, first_crash_type ASC NULLS FIRST) AS INTEGER) AS rank,
       first_crash_type, crash_count, fatalities
FROM (SELECT first_crash_type, count(*) AS crash_count, sum(injuries_fatal) AS fatalities
      FROM crash_reports GROUP BY first_crash_type)
