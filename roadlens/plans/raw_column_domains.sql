-- Feed values against warehouse column limits.
SELECT 'trafficway_type' AS column_name, 'max_length_40' AS "limit", count(trafficway_type) AS element_count, count(*) FILTER (WHERE length(trafficway_type) > 40) AS unexpected_count, count(*) FILTER (WHERE length(trafficway_type) > 40) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'alignment' AS column_name, 'max_length_40' AS "limit", count(alignment) AS element_count, count(*) FILTER (WHERE length(alignment) > 40) AS unexpected_count, count(*) FILTER (WHERE length(alignment) > 40) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'roadway_surface_cond' AS column_name, 'max_length_40' AS "limit", count(roadway_surface_cond) AS element_count, count(*) FILTER (WHERE length(roadway_surface_cond) > 40) AS unexpected_count, count(*) FILTER (WHERE length(roadway_surface_cond) > 40) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'road_defect' AS column_name, 'max_length_40' AS "limit", count(road_defect) AS element_count, count(*) FILTER (WHERE length(road_defect) > 40) AS unexpected_count, count(*) FILTER (WHERE length(road_defect) > 40) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'traffic_control_device' AS column_name, 'max_length_100' AS "limit", count(traffic_control_device) AS element_count, count(*) FILTER (WHERE length(traffic_control_device) > 100) AS unexpected_count, count(*) FILTER (WHERE length(traffic_control_device) > 100) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'weather_condition' AS column_name, 'max_length_100' AS "limit", count(weather_condition) AS element_count, count(*) FILTER (WHERE length(weather_condition) > 100) AS unexpected_count, count(*) FILTER (WHERE length(weather_condition) > 100) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'lighting_condition' AS column_name, 'max_length_100' AS "limit", count(lighting_condition) AS element_count, count(*) FILTER (WHERE length(lighting_condition) > 100) AS unexpected_count, count(*) FILTER (WHERE length(lighting_condition) > 100) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'first_crash_type' AS column_name, 'max_length_100' AS "limit", count(first_crash_type) AS element_count, count(*) FILTER (WHERE length(first_crash_type) > 100) AS unexpected_count, count(*) FILTER (WHERE length(first_crash_type) > 100) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'crash_type' AS column_name, 'max_length_100' AS "limit", count(crash_type) AS element_count, count(*) FILTER (WHERE length(crash_type) > 100) AS unexpected_count, count(*) FILTER (WHERE length(crash_type) > 100) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'intersection_related_i' AS column_name, 'max_length_100' AS "limit", count(intersection_related_i) AS element_count, count(*) FILTER (WHERE length(intersection_related_i) > 100) AS unexpected_count, count(*) FILTER (WHERE length(intersection_related_i) > 100) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'damage' AS column_name, 'max_length_100' AS "limit", count(damage) AS element_count, count(*) FILTER (WHERE length(damage) > 100) AS unexpected_count, count(*) FILTER (WHERE length(damage) > 100) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'prim_contributory_cause' AS column_name, 'max_length_100' AS "limit", count(prim_contributory_cause) AS element_count, count(*) FILTER (WHERE length(prim_contributory_cause) > 100) AS unexpected_count, count(*) FILTER (WHERE length(prim_contributory_cause) > 100) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'most_severe_injury' AS column_name, 'max_length_100' AS "limit", count(most_severe_injury) AS element_count, count(*) FILTER (WHERE length(most_severe_injury) > 100) AS unexpected_count, count(*) FILTER (WHERE length(most_severe_injury) > 100) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'num_units' AS column_name, 'whole_int' AS "limit", count(num_units) AS element_count, count(*) FILTER (WHERE (CAST(num_units AS DOUBLE) <> floor(CAST(num_units AS DOUBLE)) OR CAST(num_units AS DOUBLE) < -2147483648 OR CAST(num_units AS DOUBLE) > 2147483647)) AS unexpected_count, count(*) FILTER (WHERE (CAST(num_units AS DOUBLE) <> floor(CAST(num_units AS DOUBLE)) OR CAST(num_units AS DOUBLE) < -2147483648 OR CAST(num_units AS DOUBLE) > 2147483647)) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'injuries_total' AS column_name, 'whole_int' AS "limit", count(injuries_total) AS element_count, count(*) FILTER (WHERE (CAST(injuries_total AS DOUBLE) <> floor(CAST(injuries_total AS DOUBLE)) OR CAST(injuries_total AS DOUBLE) < -2147483648 OR CAST(injuries_total AS DOUBLE) > 2147483647)) AS unexpected_count, count(*) FILTER (WHERE (CAST(injuries_total AS DOUBLE) <> floor(CAST(injuries_total AS DOUBLE)) OR CAST(injuries_total AS DOUBLE) < -2147483648 OR CAST(injuries_total AS DOUBLE) > 2147483647)) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'injuries_fatal' AS column_name, 'whole_int' AS "limit", count(injuries_fatal) AS element_count, count(*) FILTER (WHERE (CAST(injuries_fatal AS DOUBLE) <> floor(CAST(injuries_fatal AS DOUBLE)) OR CAST(injuries_fatal AS DOUBLE) < -2147483648 OR CAST(injuries_fatal AS DOUBLE) > 2147483647)) AS unexpected_count, count(*) FILTER (WHERE (CAST(injuries_fatal AS DOUBLE) <> floor(CAST(injuries_fatal AS DOUBLE)) OR CAST(injuries_fatal AS DOUBLE) < -2147483648 OR CAST(injuries_fatal AS DOUBLE) > 2147483647)) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'injuries_incapacitating' AS column_name, 'whole_int' AS "limit", count(injuries_incapacitating) AS element_count, count(*) FILTER (WHERE (CAST(injuries_incapacitating AS DOUBLE) <> floor(CAST(injuries_incapacitating AS DOUBLE)) OR CAST(injuries_incapacitating AS DOUBLE) < -2147483648 OR CAST(injuries_incapacitating AS DOUBLE) > 2147483647)) AS unexpected_count, count(*) FILTER (WHERE (CAST(injuries_incapacitating AS DOUBLE) <> floor(CAST(injuries_incapacitating AS DOUBLE)) OR CAST(injuries_incapacitating AS DOUBLE) < -2147483648 OR CAST(injuries_incapacitating AS DOUBLE) > 2147483647)) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'injuries_non_incapacitating' AS column_name, 'whole_int' AS "limit", count(injuries_non_incapacitating) AS element_count, count(*) FILTER (WHERE (CAST(injuries_non_incapacitating AS DOUBLE) <> floor(CAST(injuries_non_incapacitating AS DOUBLE)) OR CAST(injuries_non_incapacitating AS DOUBLE) < -2147483648 OR CAST(injuries_non_incapacitating AS DOUBLE) > 2147483647)) AS unexpected_count, count(*) FILTER (WHERE (CAST(injuries_non_incapacitating AS DOUBLE) <> floor(CAST(injuries_non_incapacitating AS DOUBLE)) OR CAST(injuries_non_incapacitating AS DOUBLE) < -2147483648 OR CAST(injuries_non_incapacitating AS DOUBLE) > 2147483647)) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'injuries_reported_not_evident' AS column_name, 'whole_int' AS "limit", count(injuries_reported_not_evident) AS element_count, count(*) FILTER (WHERE (CAST(injuries_reported_not_evident AS DOUBLE) <> floor(CAST(injuries_reported_not_evident AS DOUBLE)) OR CAST(injuries_reported_not_evident AS DOUBLE) < -2147483648 OR CAST(injuries_reported_not_evident AS DOUBLE) > 2147483647)) AS unexpected_count, count(*) FILTER (WHERE (CAST(injuries_reported_not_evident AS DOUBLE) <> floor(CAST(injuries_reported_not_evident AS DOUBLE)) OR CAST(injuries_reported_not_evident AS DOUBLE) < -2147483648 OR CAST(injuries_reported_not_evident AS DOUBLE) > 2147483647)) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'injuries_no_indication' AS column_name, 'whole_int' AS "limit", count(injuries_no_indication) AS element_count, count(*) FILTER (WHERE (CAST(injuries_no_indication AS DOUBLE) <> floor(CAST(injuries_no_indication AS DOUBLE)) OR CAST(injuries_no_indication AS DOUBLE) < -2147483648 OR CAST(injuries_no_indication AS DOUBLE) > 2147483647)) AS unexpected_count, count(*) FILTER (WHERE (CAST(injuries_no_indication AS DOUBLE) <> floor(CAST(injuries_no_indication AS DOUBLE)) OR CAST(injuries_no_indication AS DOUBLE) < -2147483648 OR CAST(injuries_no_indication AS DOUBLE) > 2147483647)) = 0 AS success FROM crash_reports
