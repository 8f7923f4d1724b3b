-- Crashes that equal another one in all but the id, with the smallest id of their set.
SELECT id, kept_id, crash_date
FROM (
    SELECT id, crash_date, min(id) OVER (PARTITION BY
        crash_date, road_id, crash_hour, traffic_control_device, weather_condition, lighting_condition, first_crash_type, crash_type,
        intersection_related_i, damage, prim_contributory_cause, num_units, most_severe_injury, injuries_total, injuries_fatal,
        injuries_incapacitating, injuries_non_incapacitating, injuries_reported_not_evident, injuries_no_indication) AS kept_id
    FROM crash_fact
)
WHERE id > kept_id
