-- Per weather condition, the three determined causes with the most deaths.
SELECT weather_condition, rank, prim_contributory_cause, total_fatalities FROM (
    SELECT weather_condition, prim_contributory_cause, total_fatalities,
           CAST(row_number() OVER (PARTITION BY weather_condition
                                   ORDER BY total_fatalities DESC NULLS LAST, prim_contributory_cause ASC) AS INTEGER) AS rank
    FROM (SELECT weather_condition, prim_contributory_cause, sum(injuries_fatal) AS total_fatalities
          FROM crash_reports
          WHERE prim_contributory_cause IS NOT NULL AND prim_contributory_cause <> 'UNABLE TO DETERMINE'
          GROUP BY weather_condition, prim_contributory_cause))
WHERE rank <= 3
