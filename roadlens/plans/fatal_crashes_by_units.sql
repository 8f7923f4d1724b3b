-- Fatal crashes per number of vehicles.
SELECT CAST(row_number() OVER (ORDER BY fatal_crash_count DESC NULLS LAST, num_units ASC NULLS FIRST) AS INTEGER) AS rank,
       num_units, fatal_crash_count
FROM (SELECT num_units, count(*) AS fatal_crash_count FROM crash_reports WHERE injuries_fatal > 0 GROUP BY num_units)
