-- Date suite on the calendar built from the feed.
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
),
bounds AS (SELECT CAST(min(crash_ts) AS DATE) AS lo, CAST(max(crash_ts) AS DATE) AS hi FROM parsed),
built_calendar AS (
    SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(ceil(day(d) / 7.0) AS INTEGER) AS week
    FROM bounds, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(last_day(hi) AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
    WHERE lo IS NOT NULL
),
s_date_n AS (SELECT count(*) AS n FROM built_calendar),
s_date_long AS (
        SELECT 'date' AS column_name, CAST(date AS VARCHAR) AS v, CAST(NULL AS DOUBLE) AS x FROM built_calendar
        UNION ALL SELECT 'year' AS column_name, CAST(year AS VARCHAR) AS v, CAST(year AS DOUBLE) AS x FROM built_calendar
        UNION ALL SELECT 'month' AS column_name, CAST(month AS VARCHAR) AS v, CAST(month AS DOUBLE) AS x FROM built_calendar
        UNION ALL SELECT 'day_of_week' AS column_name, CAST(day_of_week AS VARCHAR) AS v, CAST(day_of_week AS DOUBLE) AS x FROM built_calendar
        UNION ALL SELECT 'week' AS column_name, CAST(week AS VARCHAR) AS v, CAST(week AS DOUBLE) AS x FROM built_calendar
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
checkpoint AS (
    SELECT table_name, rule_id, rule_kind, column_name, element_count, unexpected_count,
           present AND coalesce(unexpected_count = 0, TRUE) AS success
    FROM (SELECT * FROM s_date_result)
)
SELECT * FROM checkpoint
