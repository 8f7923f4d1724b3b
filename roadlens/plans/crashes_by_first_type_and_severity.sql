-- Crash type against most severe injury, with the share within the crash type.
SELECT first_crash_type, most_severe_injury, crash_count,
       CAST(crash_count AS DOUBLE) / sum(crash_count) OVER (PARTITION BY first_crash_type) * 100 AS pct_of_type
FROM (SELECT first_crash_type, most_severe_injury, count(*) AS crash_count
      FROM crash_reports GROUP BY first_crash_type, most_severe_injury)
