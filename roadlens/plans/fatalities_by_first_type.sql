-- Deaths per first collision type, deadliest first.
SELECT CAST(row_number() OVER (ORDER BY injuries_fatal DESC NULLS LAST, first_crash_type ASC NULLS FIRST) AS INTEGER) AS rank,
       first_crash_type, injuries_fatal
FROM (SELECT first_crash_type, sum(injuries_fatal) AS injuries_fatal FROM crash_reports  GROUP BY first_crash_type)
