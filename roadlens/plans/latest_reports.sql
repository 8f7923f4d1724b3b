-- Latest report per crash id (corrections win, copies collapse) and the number of reports received.
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY crash_record_id) AS report_count,
           row_number() OVER (PARTITION BY crash_record_id
                              ORDER BY received_at DESC, crash_date DESC NULLS LAST, traffic_control_device DESC NULLS LAST, weather_condition DESC NULLS LAST, lighting_condition DESC NULLS LAST, first_crash_type DESC NULLS LAST, trafficway_type DESC NULLS LAST, alignment DESC NULLS LAST, roadway_surface_cond DESC NULLS LAST, road_defect DESC NULLS LAST, crash_type DESC NULLS LAST, intersection_related_i DESC NULLS LAST, damage DESC NULLS LAST, prim_contributory_cause DESC NULLS LAST, num_units DESC NULLS LAST, most_severe_injury DESC NULLS LAST, injuries_total DESC NULLS LAST, injuries_fatal DESC NULLS LAST, injuries_incapacitating DESC NULLS LAST, injuries_non_incapacitating DESC NULLS LAST, injuries_reported_not_evident DESC NULLS LAST, injuries_no_indication DESC NULLS LAST, crash_hour DESC NULLS LAST, crash_day_of_week DESC NULLS LAST, crash_month DESC NULLS LAST) AS pick
    FROM crash_reports
)
SELECT crash_record_id, crash_date, traffic_control_device, weather_condition, lighting_condition, first_crash_type, trafficway_type, alignment, roadway_surface_cond, road_defect, crash_type, intersection_related_i, damage, prim_contributory_cause, num_units, most_severe_injury, injuries_total, injuries_fatal, injuries_incapacitating, injuries_non_incapacitating, injuries_reported_not_evident, injuries_no_indication, crash_hour, crash_day_of_week, crash_month, received_at, report_count
FROM ranked WHERE pick = 1
