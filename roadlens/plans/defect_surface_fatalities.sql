-- Deaths and crashes per road defect and surface condition.
SELECT road_defect, roadway_surface_cond, count(*) AS crash_count, sum(injuries_fatal) AS fatalities,
       sum(injuries_fatal) / count(*) * 1000 AS fatal_per_1000
FROM crash_reports GROUP BY road_defect, roadway_surface_cond
