-- Crashes per trafficway_type, ranked by count (ties: value ascending, NULL first).
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, trafficway_type ASC NULLS FIRST) AS INTEGER) AS rank,
       trafficway_type, crash_count
FROM (SELECT trafficway_type, count(*) AS crash_count FROM crash_reports GROUP BY trafficway_type)
