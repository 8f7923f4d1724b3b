-- The ten road defects with the most deaths.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY fatal_injuries_count DESC NULLS LAST, road_defect ASC NULLS FIRST) AS INTEGER) AS rank,
           road_defect, fatal_injuries_count
    FROM (SELECT road_defect, sum(injuries_fatal) AS fatal_injuries_count FROM crash_reports GROUP BY road_defect))
WHERE rank <= 10
