-- One verdict over the warehouse checkpoint.
WITH s_crash_n AS (SELECT count(*) AS n FROM crash_fact),
s_crash_long AS (
        SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS v, CAST(id AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'crash_date' AS column_name, CAST(crash_date AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'road_id' AS column_name, CAST(road_id AS VARCHAR) AS v, CAST(road_id AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'crash_hour' AS column_name, CAST(crash_hour AS VARCHAR) AS v, CAST(crash_hour AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'traffic_control_device' AS column_name, CAST(traffic_control_device AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'weather_condition' AS column_name, CAST(weather_condition AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'lighting_condition' AS column_name, CAST(lighting_condition AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'first_crash_type' AS column_name, CAST(first_crash_type AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'crash_type' AS column_name, CAST(crash_type AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'intersection_related_i' AS column_name, CAST(intersection_related_i AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'damage' AS column_name, CAST(damage AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'prim_contributory_cause' AS column_name, CAST(prim_contributory_cause AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'num_units' AS column_name, CAST(num_units AS VARCHAR) AS v, CAST(num_units AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'most_severe_injury' AS column_name, CAST(most_severe_injury AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'injuries_total' AS column_name, CAST(injuries_total AS VARCHAR) AS v, CAST(injuries_total AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'injuries_fatal' AS column_name, CAST(injuries_fatal AS VARCHAR) AS v, CAST(injuries_fatal AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'injuries_incapacitating' AS column_name, CAST(injuries_incapacitating AS VARCHAR) AS v, CAST(injuries_incapacitating AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'injuries_non_incapacitating' AS column_name, CAST(injuries_non_incapacitating AS VARCHAR) AS v, CAST(injuries_non_incapacitating AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'injuries_reported_not_evident' AS column_name, CAST(injuries_reported_not_evident AS VARCHAR) AS v, CAST(injuries_reported_not_evident AS DOUBLE) AS x FROM crash_fact
        UNION ALL SELECT 'injuries_no_indication' AS column_name, CAST(injuries_no_indication AS VARCHAR) AS v, CAST(injuries_no_indication AS DOUBLE) AS x FROM crash_fact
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
s_date_n AS (SELECT count(*) AS n FROM calendar_dim),
s_date_long AS (
        SELECT 'date' AS column_name, CAST(date AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM calendar_dim
        UNION ALL SELECT 'year' AS column_name, CAST(year AS VARCHAR) AS v, CAST(year AS DOUBLE) AS x FROM calendar_dim
        UNION ALL SELECT 'month' AS column_name, CAST(month AS VARCHAR) AS v, CAST(month AS DOUBLE) AS x FROM calendar_dim
        UNION ALL SELECT 'day_of_week' AS column_name, CAST(day_of_week AS VARCHAR) AS v, CAST(day_of_week AS DOUBLE) AS x FROM calendar_dim
        UNION ALL SELECT 'week' AS column_name, CAST(week AS VARCHAR) AS v, CAST(week AS DOUBLE) AS x FROM calendar_dim
),
s_date_cols AS (SELECT * FROM (VALUES ('date', FALSE), ('year', TRUE), ('month', TRUE), ('day_of_week', TRUE), ('week', TRUE)) AS c(column_name, is_numeric)),
s_date_stats AS (SELECT column_name, count(v) AS nn, count(*) - count(v) AS nulls FROM s_date_long GROUP BY column_name),
s_date_dups AS (
    SELECT column_name, sum(c) AS dup
    FROM (SELECT column_name, v, count(*) AS c FROM s_date_long WHERE v IS NOT NULL GROUP BY column_name, v)
    WHERE c > 1 GROUP BY column_name
),
s_date_rules AS (SELECT * FROM quality_rules WHERE suite_name = 'date'),
s_date_range AS (
    SELECT r.rule_id,
           count(*) FILTER (WHERE l.x IS NOT NULL AND ((r.min_value IS NOT NULL AND l.x < r.min_value)
                                                    OR (r.max_value IS NOT NULL AND l.x > r.max_value))) AS outside
    FROM s_date_rules r JOIN s_date_long l ON l.column_name = r.column_name
    WHERE r.rule_kind = 'between' GROUP BY r.rule_id
),
s_date_result AS (
    SELECT 'date' AS table_name, r.rule_id, r.rule_kind, r.column_name,
           c.column_name IS NOT NULL AS present,
           CASE WHEN c.column_name IS NULL THEN NULL ELSE n.n END AS element_count,
           CAST(CASE WHEN c.column_name IS NULL THEN NULL
                     WHEN r.rule_kind = 'not_null' THEN coalesce(s.nulls, 0)
                     WHEN r.rule_kind = 'unique' THEN coalesce(d.dup, 0)
                     WHEN r.rule_kind = 'between' THEN coalesce(g.outside, 0)
                     WHEN r.rule_kind = 'type_in' THEN CASE WHEN c.is_numeric THEN 0 ELSE coalesce(s.nn, 0) END
                END AS BIGINT) AS unexpected_count
    FROM s_date_rules r CROSS JOIN s_date_n n
    LEFT JOIN s_date_cols c ON c.column_name = r.column_name
    LEFT JOIN s_date_stats s ON s.column_name = r.column_name
    LEFT JOIN s_date_dups d ON d.column_name = r.column_name
    LEFT JOIN s_date_range g ON g.rule_id = r.rule_id
),
s_roadway_n AS (SELECT count(*) AS n FROM road_dim),
s_roadway_long AS (
        SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS v, CAST(id AS DOUBLE) AS x FROM road_dim
        UNION ALL SELECT 'trafficway_type' AS column_name, CAST(trafficway_type AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM road_dim
        UNION ALL SELECT 'alignment' AS column_name, CAST(alignment AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM road_dim
        UNION ALL SELECT 'roadway_surface_condition' AS column_name, CAST(roadway_surface_condition AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM road_dim
        UNION ALL SELECT 'road_defect' AS column_name, CAST(road_defect AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM road_dim
),
s_roadway_cols AS (SELECT * FROM (VALUES ('id', TRUE), ('trafficway_type', FALSE), ('alignment', FALSE), ('roadway_surface_condition', FALSE), ('road_defect', FALSE)) AS c(column_name, is_numeric)),
s_roadway_stats AS (SELECT column_name, count(v) AS nn, count(*) - count(v) AS nulls FROM s_roadway_long GROUP BY column_name),
s_roadway_dups AS (
    SELECT column_name, sum(c) AS dup
    FROM (SELECT column_name, v, count(*) AS c FROM s_roadway_long WHERE v IS NOT NULL GROUP BY column_name, v)
    WHERE c > 1 GROUP BY column_name
),
s_roadway_rules AS (SELECT * FROM quality_rules WHERE suite_name = 'roadway'),
s_roadway_range AS (
    SELECT r.rule_id,
           count(*) FILTER (WHERE l.x IS NOT NULL AND ((r.min_value IS NOT NULL AND l.x < r.min_value)
                                                    OR (r.max_value IS NOT NULL AND l.x > r.max_value))) AS outside
    FROM s_roadway_rules r JOIN s_roadway_long l ON l.column_name = r.column_name
    WHERE r.rule_kind = 'between' GROUP BY r.rule_id
),
s_roadway_result AS (
    SELECT 'roadway' AS table_name, r.rule_id, r.rule_kind, r.column_name,
           c.column_name IS NOT NULL AS present,
           CASE WHEN c.column_name IS NULL THEN NULL ELSE n.n END AS element_count,
           CAST(CASE WHEN c.column_name IS NULL THEN NULL
                     WHEN r.rule_kind = 'not_null' THEN coalesce(s.nulls, 0)
                     WHEN r.rule_kind = 'unique' THEN coalesce(d.dup, 0)
                     WHEN r.rule_kind = 'between' THEN coalesce(g.outside, 0)
                     WHEN r.rule_kind = 'type_in' THEN CASE WHEN c.is_numeric THEN 0 ELSE coalesce(s.nn, 0) END
                END AS BIGINT) AS unexpected_count
    FROM s_roadway_rules r CROSS JOIN s_roadway_n n
    LEFT JOIN s_roadway_cols c ON c.column_name = r.column_name
    LEFT JOIN s_roadway_stats s ON s.column_name = r.column_name
    LEFT JOIN s_roadway_dups d ON d.column_name = r.column_name
    LEFT JOIN s_roadway_range g ON g.rule_id = r.rule_id
),
checkpoint AS (
    SELECT table_name, rule_id, rule_kind, column_name, element_count, unexpected_count,
           present AND coalesce(unexpected_count = 0, TRUE) AS success
    FROM (SELECT * FROM s_crash_result
    UNION ALL SELECT * FROM s_date_result
    UNION ALL SELECT * FROM s_roadway_result)
)
SELECT count(*) AS rule_count, count(*) FILTER (WHERE NOT success) AS failed_rules,
       count(*) FILTER (WHERE NOT success) = 0 AS passed
FROM checkpoint
