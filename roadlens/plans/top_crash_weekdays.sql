-- The three busiest stored weekdays.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count DESC, crash_day_of_week ASC NULLS FIRST) AS INTEGER) AS rank, crash_day_of_week, count
    FROM (SELECT crash_day_of_week, count(*) AS count FROM crash_reports GROUP BY crash_day_of_week))
WHERE rank <= 3
