-- NULL count of every feed column.
SELECT 'crash_record_id' AS column_name, count(*) AS element_count, count(*) - count(crash_record_id) AS null_count, count(*) = count(crash_record_id) AS success FROM crash_reports
UNION ALL
SELECT 'crash_date' AS column_name, count(*) AS element_count, count(*) - count(crash_date) AS null_count, count(*) = count(crash_date) AS success FROM crash_reports
UNION ALL
SELECT 'traffic_control_device' AS column_name, count(*) AS element_count, count(*) - count(traffic_control_device) AS null_count, count(*) = count(traffic_control_device) AS success FROM crash_reports
UNION ALL
SELECT 'weather_condition' AS column_name, count(*) AS element_count, count(*) - count(weather_condition) AS null_count, count(*) = count(weather_condition) AS success FROM crash_reports
UNION ALL
SELECT 'lighting_condition' AS column_name, count(*) AS element_count, count(*) - count(lighting_condition) AS null_count, count(*) = count(lighting_condition) AS success FROM crash_reports
UNION ALL
SELECT 'first_crash_type' AS column_name, count(*) AS element_count, count(*) - count(first_crash_type) AS null_count, count(*) = count(first_crash_type) AS success FROM crash_reports
UNION ALL
SELECT 'trafficway_type' AS column_name, count(*) AS element_count, count(*) - count(trafficway_type) AS null_count, count(*) = count(trafficway_type) AS success FROM crash_reports
UNION ALL
SELECT 'alignment' AS column_name, count(*) AS element_count, count(*) - count(alignment) AS null_count, count(*) = count(alignment) AS success FROM crash_reports
UNION ALL
SELECT 'roadway_surface_cond' AS column_name, count(*) AS element_count, count(*) - count(roadway_surface_cond) AS null_count, count(*) = count(roadway_surface_cond) AS success FROM crash_reports
UNION ALL
SELECT 'road_defect' AS column_name, count(*) AS element_count, count(*) - count(road_defect) AS null_count, count(*) = count(road_defect) AS success FROM crash_reports
UNION ALL
SELECT 'crash_type' AS column_name, count(*) AS element_count, count(*) - count(crash_type) AS null_count, count(*) = count(crash_type) AS success FROM crash_reports
UNION ALL
SELECT 'intersection_related_i' AS column_name, count(*) AS element_count, count(*) - count(intersection_related_i) AS null_count, count(*) = count(intersection_related_i) AS success FROM crash_reports
UNION ALL
SELECT 'damage' AS column_name, count(*) AS element_count, count(*) - count(damage) AS null_count, count(*) = count(damage) AS success FROM crash_reports
UNION ALL
SELECT 'prim_contributory_cause' AS column_name, count(*) AS element_count, count(*) - count(prim_contributory_cause) AS null_count, count(*) = count(prim_contributory_cause) AS success FROM crash_reports
UNION ALL
SELECT 'num_units' AS column_name, count(*) AS element_count, count(*) - count(num_units) AS null_count, count(*) = count(num_units) AS success FROM crash_reports
UNION ALL
SELECT 'most_severe_injury' AS column_name, count(*) AS element_count, count(*) - count(most_severe_injury) AS null_count, count(*) = count(most_severe_injury) AS success FROM crash_reports
UNION ALL
SELECT 'injuries_total' AS column_name, count(*) AS element_count, count(*) - count(injuries_total) AS null_count, count(*) = count(injuries_total) AS success FROM crash_reports
UNION ALL
SELECT 'injuries_fatal' AS column_name, count(*) AS element_count, count(*) - count(injuries_fatal) AS null_count, count(*) = count(injuries_fatal) AS success FROM crash_reports
UNION ALL
SELECT 'injuries_incapacitating' AS column_name, count(*) AS element_count, count(*) - count(injuries_incapacitating) AS null_count, count(*) = count(injuries_incapacitating) AS success FROM crash_reports
UNION ALL
SELECT 'injuries_non_incapacitating' AS column_name, count(*) AS element_count, count(*) - count(injuries_non_incapacitating) AS null_count, count(*) = count(injuries_non_incapacitating) AS success FROM crash_reports
UNION ALL
SELECT 'injuries_reported_not_evident' AS column_name, count(*) AS element_count, count(*) - count(injuries_reported_not_evident) AS null_count, count(*) = count(injuries_reported_not_evident) AS success FROM crash_reports
UNION ALL
SELECT 'injuries_no_indication' AS column_name, count(*) AS element_count, count(*) - count(injuries_no_indication) AS null_count, count(*) = count(injuries_no_indication) AS success FROM crash_reports
UNION ALL
SELECT 'crash_hour' AS column_name, count(*) AS element_count, count(*) - count(crash_hour) AS null_count, count(*) = count(crash_hour) AS success FROM crash_reports
UNION ALL
SELECT 'crash_day_of_week' AS column_name, count(*) AS element_count, count(*) - count(crash_day_of_week) AS null_count, count(*) = count(crash_day_of_week) AS success FROM crash_reports
UNION ALL
SELECT 'crash_month' AS column_name, count(*) AS element_count, count(*) - count(crash_month) AS null_count, count(*) = count(crash_month) AS success FROM crash_reports
UNION ALL
SELECT 'received_at' AS column_name, count(*) AS element_count, count(*) - count(received_at) AS null_count, count(*) = count(received_at) AS success FROM crash_reports
