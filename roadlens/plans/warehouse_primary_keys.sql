-- Presence and uniqueness of each warehouse key.
WITH k AS (
    SELECT 'crash' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS v FROM crash_fact
    UNION ALL SELECT 'roadway', 'id', CAST(id AS VARCHAR) FROM road_dim
    UNION ALL SELECT 'date', 'date', CAST(date AS VARCHAR) FROM calendar_dim
), g AS (SELECT table_name, column_name, v, count(*) AS c FROM k GROUP BY ALL)
SELECT table_name, column_name, CAST(sum(c) AS BIGINT) AS element_count,
       CAST(coalesce(sum(c) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(c) FILTER (WHERE v IS NOT NULL AND c > 1), 0) AS BIGINT) AS duplicate_count,
       coalesce(sum(c) FILTER (WHERE v IS NULL), 0) = 0 AND coalesce(sum(c) FILTER (WHERE v IS NOT NULL AND c > 1), 0) = 0 AS success
FROM g GROUP BY table_name, column_name
