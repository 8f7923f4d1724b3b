-- Mart suites of the stored rules on marts built from the warehouse.
WITH mart_time AS (
    SELECT f.crash_date, c.day_of_week, f.crash_hour, count(*) AS total_crashes,
           count(f.injuries_fatal) AS total_fatal_injuries, CAST(sum(f.injuries_fatal) AS BIGINT) AS sum_fatal_injuries
    FROM crash_fact f JOIN calendar_dim c ON f.crash_date = c.date
    GROUP BY f.crash_date, c.day_of_week, f.crash_hour
),
mart_factors AS (
    SELECT f.prim_contributory_cause, f.weather_condition, r.road_defect, count(*) AS total_crashes,
           avg(f.injuries_fatal) AS avg_fatal_injuries, CAST(sum(f.injuries_fatal) AS BIGINT) AS sum_fatal_injuries,
           CAST(sum(f.injuries_incapacitating) AS BIGINT) AS total_injuries_incapacitating,
           CAST(sum(f.injuries_non_incapacitating) AS BIGINT) AS total_injuries_non_incapacitating,
           CAST(sum(f.injuries_reported_not_evident) AS BIGINT) AS total_injuries_reported_not_evident,
           CAST(sum(f.injuries_no_indication) AS BIGINT) AS total_injuries_no_indication
    FROM crash_fact f JOIN road_dim r ON f.road_id = r.id
    GROUP BY f.prim_contributory_cause, f.weather_condition, r.road_defect
),
s_crash_time_n AS (SELECT count(*) AS n FROM mart_time),
s_crash_time_long AS (
        SELECT 'crash_date' AS column_name, CAST(crash_date AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM mart_time
        UNION ALL SELECT 'day_of_week' AS column_name, CAST(day_of_week AS VARCHAR) AS v, CAST(day_of_week AS DOUBLE) AS x FROM mart_time
        UNION ALL SELECT 'crash_hour' AS column_name, CAST(crash_hour AS VARCHAR) AS v, CAST(crash_hour AS DOUBLE) AS x FROM mart_time
        UNION ALL SELECT 'total_crashes' AS column_name, CAST(total_crashes AS VARCHAR) AS v, CAST(total_crashes AS DOUBLE) AS x FROM mart_time
        UNION ALL SELECT 'total_fatal_injuries' AS column_name, CAST(total_fatal_injuries AS VARCHAR) AS v, CAST(total_fatal_injuries AS DOUBLE) AS x FROM mart_time
        UNION ALL SELECT 'sum_fatal_injuries' AS column_name, CAST(sum_fatal_injuries AS VARCHAR) AS v, CAST(sum_fatal_injuries AS DOUBLE) AS x FROM mart_time
),
s_crash_time_cols AS (SELECT * FROM (VALUES ('crash_date', FALSE), ('day_of_week', TRUE), ('crash_hour', TRUE), ('total_crashes', TRUE), ('total_fatal_injuries', TRUE), ('sum_fatal_injuries', TRUE)) AS c(column_name, is_numeric)),
s_crash_time_stats AS (SELECT column_name, count(v) AS nn, count(*) - count(v) AS nulls FROM s_crash_time_long GROUP BY column_name),
s_crash_time_dups AS (
    SELECT column_name, sum(c) AS dup
    FROM (SELECT column_name, v, count(*) AS c FROM s_crash_time_long WHERE v IS NOT NULL GROUP BY column_name, v)
    WHERE c > 1 GROUP BY column_name
),
s_crash_time_rules AS (SELECT * FROM quality_rules WHERE suite_name = 'crash_time'),
s_crash_time_range AS (
    SELECT r.rule_id,
           count(*) FILTER (WHERE l.x IS NOT NULL AND ((r.min_value IS NOT NULL AND l.x < r.min_value)
                                                    OR (r.max_value IS NOT NULL AND l.x > r.max_value))) AS outside
    FROM s_crash_time_rules r JOIN s_crash_time_long l ON l.column_name = r.column_name
    WHERE r.rule_kind = 'between' GROUP BY r.rule_id
),
s_crash_time_result AS (
    SELECT 'crash_time' AS table_name, r.rule_id, r.rule_kind, r.column_name,
           c.column_name IS NOT NULL AS present,
           CASE WHEN c.column_name IS NULL THEN NULL ELSE n.n END AS element_count,
           CAST(CASE WHEN c.column_name IS NULL THEN NULL
                     WHEN r.rule_kind = 'not_null' THEN coalesce(s.nulls, 0)
                     WHEN r.rule_kind = 'unique' THEN coalesce(d.dup, 0)
                     WHEN r.rule_kind = 'between' THEN coalesce(g.outside, 0)
                     WHEN r.rule_kind = 'type_in' THEN CASE WHEN c.is_numeric THEN 0 ELSE coalesce(s.nn, 0) END
                END AS BIGINT) AS unexpected_count
    FROM s_crash_time_rules r CROSS JOIN s_crash_time_n n
    LEFT JOIN s_crash_time_cols c ON c.column_name = r.column_name
    LEFT JOIN s_crash_time_stats s ON s.column_name = r.column_name
    LEFT JOIN s_crash_time_dups d ON d.column_name = r.column_name
    LEFT JOIN s_crash_time_range g ON g.rule_id = r.rule_id
),
s_crash_factors_n AS (SELECT count(*) AS n FROM mart_factors),
s_crash_factors_long AS (
        SELECT 'prim_contributory_cause' AS column_name, CAST(prim_contributory_cause AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM mart_factors
        UNION ALL SELECT 'weather_condition' AS column_name, CAST(weather_condition AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM mart_factors
        UNION ALL SELECT 'road_defect' AS column_name, CAST(road_defect AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM mart_factors
        UNION ALL SELECT 'total_crashes' AS column_name, CAST(total_crashes AS VARCHAR) AS v, CAST(total_crashes AS DOUBLE) AS x FROM mart_factors
        UNION ALL SELECT 'avg_fatal_injuries' AS column_name, CAST(avg_fatal_injuries AS VARCHAR) AS v, CAST(avg_fatal_injuries AS DOUBLE) AS x FROM mart_factors
        UNION ALL SELECT 'sum_fatal_injuries' AS column_name, CAST(sum_fatal_injuries AS VARCHAR) AS v, CAST(sum_fatal_injuries AS DOUBLE) AS x FROM mart_factors
        UNION ALL SELECT 'total_injuries_incapacitating' AS column_name, CAST(total_injuries_incapacitating AS VARCHAR) AS v, CAST(total_injuries_incapacitating AS DOUBLE) AS x FROM mart_factors
        UNION ALL SELECT 'total_injuries_non_incapacitating' AS column_name, CAST(total_injuries_non_incapacitating AS VARCHAR) AS v, CAST(total_injuries_non_incapacitating AS DOUBLE) AS x FROM mart_factors
        UNION ALL SELECT 'total_injuries_reported_not_evident' AS column_name, CAST(total_injuries_reported_not_evident AS VARCHAR) AS v, CAST(total_injuries_reported_not_evident AS DOUBLE) AS x FROM mart_factors
        UNION ALL SELECT 'total_injuries_no_indication' AS column_name, CAST(total_injuries_no_indication AS VARCHAR) AS v, CAST(total_injuries_no_indication AS DOUBLE) AS x FROM mart_factors
),
s_crash_factors_cols AS (SELECT * FROM (VALUES ('prim_contributory_cause', FALSE), ('weather_condition', FALSE), ('road_defect', FALSE), ('total_crashes', TRUE), ('avg_fatal_injuries', TRUE), ('sum_fatal_injuries', TRUE), ('total_injuries_incapacitating', TRUE), ('total_injuries_non_incapacitating', TRUE), ('total_injuries_reported_not_evident', TRUE), ('total_injuries_no_indication', TRUE)) AS c(column_name, is_numeric)),
s_crash_factors_stats AS (SELECT column_name, count(v) AS nn, count(*) - count(v) AS nulls FROM s_crash_factors_long GROUP BY column_name),
s_crash_factors_dups AS (
    SELECT column_name, sum(c) AS dup
    FROM (SELECT column_name, v, count(*) AS c FROM s_crash_factors_long WHERE v IS NOT NULL GROUP BY column_name, v)
    WHERE c > 1 GROUP BY column_name
),
s_crash_factors_rules AS (SELECT * FROM quality_rules WHERE suite_name = 'crash_factors'),
s_crash_factors_range AS (
    SELECT r.rule_id,
           count(*) FILTER (WHERE l.x IS NOT NULL AND ((r.min_value IS NOT NULL AND l.x < r.min_value)
                                                    OR (r.max_value IS NOT NULL AND l.x > r.max_value))) AS outside
    FROM s_crash_factors_rules r JOIN s_crash_factors_long l ON l.column_name = r.column_name
    WHERE r.rule_kind = 'between' GROUP BY r.rule_id
),
s_crash_factors_result AS (
    SELECT 'crash_factors' AS table_name, r.rule_id, r.rule_kind, r.column_name,
           c.column_name IS NOT NULL AS present,
           CASE WHEN c.column_name IS NULL THEN NULL ELSE n.n END AS element_count,
           CAST(CASE WHEN c.column_name IS NULL THEN NULL
                     WHEN r.rule_kind = 'not_null' THEN coalesce(s.nulls, 0)
                     WHEN r.rule_kind = 'unique' THEN coalesce(d.dup, 0)
                     WHEN r.rule_kind = 'between' THEN coalesce(g.outside, 0)
                     WHEN r.rule_kind = 'type_in' THEN CASE WHEN c.is_numeric THEN 0 ELSE coalesce(s.nn, 0) END
                END AS BIGINT) AS unexpected_count
    FROM s_crash_factors_rules r CROSS JOIN s_crash_factors_n n
    LEFT JOIN s_crash_factors_cols c ON c.column_name = r.column_name
    LEFT JOIN s_crash_factors_stats s ON s.column_name = r.column_name
    LEFT JOIN s_crash_factors_dups d ON d.column_name = r.column_name
    LEFT JOIN s_crash_factors_range g ON g.rule_id = r.rule_id
),
checkpoint AS (
    SELECT table_name, rule_id, rule_kind, column_name, element_count, unexpected_count,
           present AND coalesce(unexpected_count = 0, TRUE) AS success
    FROM (SELECT * FROM s_crash_time_result
    UNION ALL SELECT * FROM s_crash_factors_result)
)
SELECT * FROM checkpoint
