-- Crashes per traffic_control_device, ranked by count (ties: value ascending, NULL first).
SELECT CAST(row_number() OVER (ORDER BY crash_count DESC, traffic_control_device ASC NULLS FIRST) AS INTEGER) AS rank,
       traffic_control_device, crash_count
FROM (SELECT traffic_control_device, count(*) AS crash_count FROM crash_reports GROUP BY traffic_control_device)
