-- Deaths per crash and share of fatal crashes per cause.
SELECT prim_contributory_cause, count(*) AS crash_count,
       count(*) FILTER (WHERE injuries_fatal > 0) AS fatal_crash_count,
       avg(injuries_fatal) AS avg_fatal_injuries,
       CAST(count(*) FILTER (WHERE injuries_fatal > 0) AS DOUBLE) / count(*) * 100 AS fatal_crash_pct
FROM crash_reports GROUP BY prim_contributory_cause
