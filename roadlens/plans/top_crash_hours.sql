-- The three busiest stored hours.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, crash_hour ASC NULLS FIRST) AS INTEGER) AS rank, crash_hour, count
    FROM (SELECT crash_hour, count(*) AS count FROM crash_reports GROUP BY crash_hour))
WHERE rank <= 3
