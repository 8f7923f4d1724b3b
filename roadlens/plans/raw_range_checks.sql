-- Range rules on the feed's hour, weekday and month codes.
SELECT 'crash_hour' AS column_name, 0 AS min_value, 23 AS max_value, count(*) AS element_count,
       count(*) FILTER (WHERE crash_hour NOT BETWEEN 0 AND 23) AS unexpected_count,
       count(*) FILTER (WHERE crash_hour NOT BETWEEN 0 AND 23) = 0 AS success FROM crash_reports
UNION ALL
SELECT 'crash_day_of_week', 1, 7, count(*), count(*) FILTER (WHERE crash_day_of_week NOT BETWEEN 1 AND 7),
       count(*) FILTER (WHERE crash_day_of_week NOT BETWEEN 1 AND 7) = 0 FROM crash_reports
UNION ALL
SELECT 'crash_month', 1, 12, count(*), count(*) FILTER (WHERE crash_month NOT BETWEEN 1 AND 12),
       count(*) FILTER (WHERE crash_month NOT BETWEEN 1 AND 12) = 0 FROM crash_reports
