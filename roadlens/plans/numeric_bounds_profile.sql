-- Smallest and largest value and non-NULL count of each numeric feed column.
SELECT 'num_units' AS column_name, CAST(min(num_units) AS DOUBLE) AS min_value, CAST(max(num_units) AS DOUBLE) AS max_value, count(num_units) AS non_null_count FROM crash_reports
UNION ALL
SELECT 'injuries_total' AS column_name, CAST(min(injuries_total) AS DOUBLE) AS min_value, CAST(max(injuries_total) AS DOUBLE) AS max_value, count(injuries_total) AS non_null_count FROM crash_reports
UNION ALL
SELECT 'injuries_fatal' AS column_name, CAST(min(injuries_fatal) AS DOUBLE) AS min_value, CAST(max(injuries_fatal) AS DOUBLE) AS max_value, count(injuries_fatal) AS non_null_count FROM crash_reports
UNION ALL
SELECT 'injuries_incapacitating' AS column_name, CAST(min(injuries_incapacitating) AS DOUBLE) AS min_value, CAST(max(injuries_incapacitating) AS DOUBLE) AS max_value, count(injuries_incapacitating) AS non_null_count FROM crash_reports
UNION ALL
SELECT 'injuries_non_incapacitating' AS column_name, CAST(min(injuries_non_incapacitating) AS DOUBLE) AS min_value, CAST(max(injuries_non_incapacitating) AS DOUBLE) AS max_value, count(injuries_non_incapacitating) AS non_null_count FROM crash_reports
UNION ALL
SELECT 'injuries_reported_not_evident' AS column_name, CAST(min(injuries_reported_not_evident) AS DOUBLE) AS min_value, CAST(max(injuries_reported_not_evident) AS DOUBLE) AS max_value, count(injuries_reported_not_evident) AS non_null_count FROM crash_reports
UNION ALL
SELECT 'injuries_no_indication' AS column_name, CAST(min(injuries_no_indication) AS DOUBLE) AS min_value, CAST(max(injuries_no_indication) AS DOUBLE) AS max_value, count(injuries_no_indication) AS non_null_count FROM crash_reports
UNION ALL
SELECT 'crash_hour' AS column_name, CAST(min(crash_hour) AS DOUBLE) AS min_value, CAST(max(crash_hour) AS DOUBLE) AS max_value, count(crash_hour) AS non_null_count FROM crash_reports
UNION ALL
SELECT 'crash_day_of_week' AS column_name, CAST(min(crash_day_of_week) AS DOUBLE) AS min_value, CAST(max(crash_day_of_week) AS DOUBLE) AS max_value, count(crash_day_of_week) AS non_null_count FROM crash_reports
UNION ALL
SELECT 'crash_month' AS column_name, CAST(min(crash_month) AS DOUBLE) AS min_value, CAST(max(crash_month) AS DOUBLE) AS max_value, count(crash_month) AS non_null_count FROM crash_reports
