-- The fifteen determined causes with the most deaths.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_fatalities DESC NULLS LAST, prim_contributory_cause ASC) AS INTEGER) AS rank,
           prim_contributory_cause, total_fatalities
    FROM (SELECT prim_contributory_cause, sum(injuries_fatal) AS total_fatalities
          FROM crash_reports
          WHERE prim_contributory_cause IS NOT NULL AND prim_contributory_cause <> 'UNABLE TO DETERMINE'
          GROUP BY prim_contributory_cause))
WHERE rank <= 15
