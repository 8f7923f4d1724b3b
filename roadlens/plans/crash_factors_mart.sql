-- Contributing-factor mart from the warehouse fact and roadway table.
WITH joined AS (
    SELECT f.*, r.road_defect FROM crash_fact f JOIN road_dim r ON f.road_id = r.id
)
SELECT prim_contributory_cause, weather_condition, road_defect, count(*) AS total_crashes,
       avg(injuries_fatal) AS avg_fatal_injuries, CAST(sum(injuries_fatal) AS BIGINT) AS sum_fatal_injuries,
       CAST(sum(injuries_incapacitating) AS BIGINT) AS total_injuries_incapacitating,
       CAST(sum(injuries_non_incapacitating) AS BIGINT) AS total_injuries_non_incapacitating,
       CAST(sum(injuries_reported_not_evident) AS BIGINT) AS total_injuries_reported_not_evident,
       CAST(sum(injuries_no_indication) AS BIGINT) AS total_injuries_no_indication
FROM joined GROUP BY prim_contributory_cause, weather_condition, road_defect
