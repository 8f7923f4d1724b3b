-- Row counts of the three copied warehouse tables.
SELECT 'crash' AS table_name, count(*) AS row_count FROM crash_fact
UNION ALL SELECT 'roadway', count(*) FROM road_dim
UNION ALL SELECT 'date', count(*) FROM calendar_dim
