-- Distinct roadway combinations numbered in ascending order, NULL first.
SELECT CAST(row_number() OVER (ORDER BY trafficway_type ASC NULLS FIRST, alignment ASC NULLS FIRST,
                                        roadway_surface_condition ASC NULLS FIRST, road_defect ASC NULLS FIRST) AS BIGINT) AS id,
       trafficway_type, alignment, roadway_surface_condition, road_defect
FROM (SELECT DISTINCT trafficway_type, alignment, roadway_surface_cond AS roadway_surface_condition, road_defect
      FROM crash_reports)
