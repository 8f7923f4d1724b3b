-- Crashes per roadway_surface_cond, ranked by count (ties: value ascending, NULL first).
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, roadway_surface_cond ASC NULLS FIRST) AS INTEGER) AS rank,
       roadway_surface_cond, crash_count
FROM (SELECT roadway_surface_cond, count(*) AS crash_count FROM crash_reports GROUP BY roadway_surface_cond)
