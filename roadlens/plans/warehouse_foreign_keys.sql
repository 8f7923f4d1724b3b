-- Fact references without a parent row.
SELECT 'road_id' AS column_name, count(road_id) AS element_count,
       count(*) FILTER (WHERE road_id IS NOT NULL AND road_id NOT IN (SELECT id FROM road_dim WHERE id IS NOT NULL)) AS unexpected_count,
       count(*) FILTER (WHERE road_id IS NOT NULL AND road_id NOT IN (SELECT id FROM road_dim WHERE id IS NOT NULL)) = 0 AS success
FROM crash_fact
UNION ALL
SELECT 'crash_date', count(crash_date),
       count(*) FILTER (WHERE crash_date IS NOT NULL AND crash_date NOT IN (SELECT date FROM calendar_dim WHERE date IS NOT NULL)),
       count(*) FILTER (WHERE crash_date IS NOT NULL AND crash_date NOT IN (SELECT date FROM calendar_dim WHERE date IS NOT NULL)) = 0
FROM crash_fact
