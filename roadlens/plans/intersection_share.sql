-- Share of crashes per intersection flag.
SELECT intersection_related_i, count(*) AS crash_count,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM crash_reports) * 100 AS pct
FROM crash_reports GROUP BY intersection_related_i
