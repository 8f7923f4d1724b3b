-- Crash suite on the fact built from the feed.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
),
built_roadway AS (
    SELECT CAST(row_number() OVER (ORDER BY trafficway_type ASC NULLS FIRST, alignment ASC NULLS FIRST,
                                            roadway_surface_condition ASC NULLS FIRST, road_defect ASC NULLS FIRST) AS BIGINT) AS id,
           trafficway_type, alignment, roadway_surface_condition, road_defect
    FROM (SELECT DISTINCT trafficway_type, alignment, roadway_surface_cond AS roadway_surface_condition, road_defect
          FROM crash_reports)
),
built_fact AS (
    SELECT CAST(row_number() OVER () AS BIGINT) AS id, CAST(p.crash_ts AS DATE) AS crash_date, r.id AS road_id,
           p.crash_hour, p.traffic_control_device, p.weather_condition, p.lighting_condition, p.first_crash_type, p.crash_type, p.intersection_related_i, p.damage, p.prim_contributory_cause, p.num_units, p.most_severe_injury,
           CAST(round(p.injuries_total) AS INTEGER) AS injuries_total, CAST(round(p.injuries_fatal) AS INTEGER) AS injuries_fatal, CAST(round(p.injuries_incapacitating) AS INTEGER) AS injuries_incapacitating, CAST(round(p.injuries_non_incapacitating) AS INTEGER) AS injuries_non_incapacitating, CAST(round(p.injuries_reported_not_evident) AS INTEGER) AS injuries_reported_not_evident, CAST(round(p.injuries_no_indication) AS INTEGER) AS injuries_no_indication
    FROM parsed p JOIN built_roadway r
      ON p.trafficway_type = r.trafficway_type AND p.alignment = r.alignment
     AND p.roadway_surface_cond = r.roadway_surface_condition AND p.road_defect = r.road_defect
    WHERE p.crash_ts IS NOT NULL
),
s_crash_n AS (SELECT count(*) AS n FROM built_fact),
s_crash_long AS (
        SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS v, CAST(id AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'crash_date' AS column_name, CAST(crash_date AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'road_id' AS column_name, CAST(road_id AS VARCHAR) AS v, CAST(road_id AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'crash_hour' AS column_name, CAST(crash_hour AS VARCHAR) AS v, CAST(crash_hour AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'traffic_control_device' AS column_name, CAST(traffic_control_device AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'weather_condition' AS column_name, CAST(weather_condition AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'lighting_condition' AS column_name, CAST(lighting_condition AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'first_crash_type' AS column_name, CAST(first_crash_type AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'crash_type' AS column_name, CAST(crash_type AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'intersection_related_i' AS column_name, CAST(intersection_related_i AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'damage' AS column_name, CAST(damage AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'prim_contributory_cause' AS column_name, CAST(prim_contributory_cause AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'num_units' AS column_name, CAST(num_units AS VARCHAR) AS v, CAST(num_units AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'most_severe_injury' AS column_name, CAST(most_severe_injury AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'injuries_total' AS column_name, CAST(injuries_total AS VARCHAR) AS v, CAST(injuries_total AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'injuries_fatal' AS column_name, CAST(injuries_fatal AS VARCHAR) AS v, CAST(injuries_fatal AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'injuries_incapacitating' AS column_name, CAST(injuries_incapacitating AS VARCHAR) AS v, CAST(injuries_incapacitating AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'injuries_non_incapacitating' AS column_name, CAST(injuries_non_incapacitating AS VARCHAR) AS v, CAST(injuries_non_incapacitating AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'injuries_reported_not_evident' AS column_name, CAST(injuries_reported_not_evident AS VARCHAR) AS v, CAST(injuries_reported_not_evident AS DOUBLE) AS x FROM built_fact
        UNION ALL SELECT 'injuries_no_indication' AS column_name, CAST(injuries_no_indication AS VARCHAR) AS v, CAST(injuries_no_indication AS DOUBLE) AS x FROM built_fact
),
s_crash_cols AS (SELECT * FROM (VALUES ('id', TRUE), ('crash_date', FALSE), ('road_id', TRUE), ('crash_hour', TRUE), ('traffic_control_device', FALSE), ('weather_condition', FALSE), ('lighting_condition', FALSE), ('first_crash_type', FALSE), ('crash_type', FALSE), ('intersection_related_i', FALSE), ('damage', FALSE), ('prim_contributory_cause', FALSE), ('num_units', TRUE), ('most_severe_injury', FALSE), ('injuries_total', TRUE), ('injuries_fatal', TRUE), ('injuries_incapacitating', TRUE), ('injuries_non_incapacitating', TRUE), ('injuries_reported_not_evident', TRUE), ('injuries_no_indication', TRUE)) AS c(column_name, is_numeric)),
s_crash_stats AS (SELECT column_name, count(v) AS nn, count(*) - count(v) AS nulls FROM s_crash_long GROUP BY column_name),
s_crash_dups AS (
    SELECT column_name, sum(c) AS dup
    FROM (SELECT column_name, v, count(*) AS c FROM s_crash_long WHERE v IS NOT NULL GROUP BY column_name, v)
    WHERE c > 1 GROUP BY column_name
),
s_crash_rules AS (SELECT * FROM quality_rules WHERE suite_name = 'crash'),
s_crash_range AS (
    SELECT r.rule_id,
           count(*) FILTER (WHERE l.x IS NOT NULL AND ((r.min_value IS NOT NULL AND l.x < r.min_value)
                                                    OR (r.max_value IS NOT NULL AND l.x > r.max_value))) AS outside
    FROM s_crash_rules r JOIN s_crash_long l ON l.column_name = r.column_name
    WHERE r.rule_kind = 'between' GROUP BY r.rule_id
),
s_crash_result AS (
    SELECT 'crash' AS table_name, r.rule_id, r.rule_kind, r.column_name,
           c.column_name IS NOT NULL AS present,
           CASE WHEN c.column_name IS NULL THEN NULL ELSE n.n END AS element_count,
           CAST(CASE WHEN c.column_name IS NULL THEN NULL
                     WHEN r.rule_kind = 'not_null' THEN coalesce(s.nulls, 0)
                     WHEN r.rule_kind = 'unique' THEN coalesce(d.dup, 0)
                     WHEN r.rule_kind = 'between' THEN coalesce(g.outside, 0)
                     WHEN r.rule_kind = 'type_in' THEN CASE WHEN c.is_numeric THEN 0 ELSE coalesce(s.nn, 0) END
                END AS BIGINT) AS unexpected_count
    FROM s_crash_rules r CROSS JOIN s_crash_n n
    LEFT JOIN s_crash_cols c ON c.column_name = r.column_name
    LEFT JOIN s_crash_stats s ON s.column_name = r.column_name
    LEFT JOIN s_crash_dups d ON d.column_name = r.column_name
    LEFT JOIN s_crash_range g ON g.rule_id = r.rule_id
),
checkpoint AS (
    SELECT table_name, rule_id, rule_kind, column_name, element_count, unexpected_count,
           present AND coalesce(unexpected_count = 0, TRUE) AS success
    FROM (SELECT * FROM s_crash_result)
)
SELECT * FROM checkpoint
