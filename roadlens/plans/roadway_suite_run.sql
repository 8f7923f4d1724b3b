-- Roadway suite on the roadway table built from the feed.
WITH built_roadway AS (
    SELECT CAST(row_number() OVER (ORDER BY trafficway_type ASC NULLS FIRST, alignment ASC NULLS FIRST,
                                            roadway_surface_condition ASC NULLS FIRST, road_defect ASC NULLS FIRST) AS BIGINT) AS id,
           trafficway_type, alignment, roadway_surface_condition, road_defect
    FROM (SELECT DISTINCT trafficway_type, alignment, roadway_surface_cond AS roadway_surface_condition, road_defect
          FROM crash_reports)
),
s_roadway_n AS (SELECT count(*) AS n FROM built_roadway),
s_roadway_long AS (
        SELECT 'id' AS column_name, CAST(id AS VARCHAR) AS v, CAST(id AS DOUBLE) AS x FROM built_roadway
        UNION ALL SELECT 'trafficway_type' AS column_name, CAST(trafficway_type AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_roadway
        UNION ALL SELECT 'alignment' AS column_name, CAST(alignment AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_roadway
        UNION ALL SELECT 'roadway_surface_condition' AS column_name, CAST(roadway_surface_condition AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_roadway
        UNION ALL SELECT 'road_defect' AS column_name, CAST(road_defect AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_roadway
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
    FROM (SELECT * FROM s_roadway_result)
)
SELECT * FROM checkpoint
