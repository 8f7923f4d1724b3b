-- Repeated report ids and exact copies in the feed.
WITH per_id AS (SELECT crash_record_id, count(*) AS c FROM crash_reports GROUP BY crash_record_id),
ids AS (SELECT sum(c) AS element_count,
               coalesce(sum(c) FILTER (WHERE crash_record_id IS NOT NULL AND c > 1), 0) AS unexpected_count,
               count(*) FILTER (WHERE crash_record_id IS NOT NULL AND c > 1) AS repeated_ids FROM per_id),
copies AS (SELECT coalesce(sum(c - 1), 0) AS exact_copies FROM (SELECT count(*) AS c FROM crash_reports GROUP BY crash_record_id, crash_date, traffic_control_device, weather_condition, lighting_condition, first_crash_type, trafficway_type, alignment, roadway_surface_cond, road_defect, crash_type, intersection_related_i, damage, prim_contributory_cause, num_units, most_severe_injury, injuries_total, injuries_fatal, injuries_incapacitating, injuries_non_incapacitating, injuries_reported_not_evident, injuries_no_indication, crash_hour, crash_day_of_week, crash_month, received_at))
SELECT CAST(element_count AS BIGINT) AS element_count, CAST(unexpected_count AS BIGINT) AS unexpected_count,
       repeated_ids, CAST(exact_copies AS BIGINT) AS exact_copies, unexpected_count = 0 AS success
FROM ids, copies
