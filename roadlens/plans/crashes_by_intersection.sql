-- Crashes per intersection_related_i, ranked by count (ties: value ascending, NULL first).
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, intersection_related_i ASC NULLS FIRST) AS INTEGER) AS rank,
       intersection_related_i, crash_count
FROM (SELECT intersection_related_i, count(*) AS crash_count FROM crash_reports GROUP BY intersection_related_i)
