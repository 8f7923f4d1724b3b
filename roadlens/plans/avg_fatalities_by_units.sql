-- Mean deaths per crash per number of vehicles.
SELECT CAST(row_number() OVER (ORDER BY fatal_injuries DESC NULLS LAST, num_units ASC NULLS FIRST) AS INTEGER) AS rank,
       num_units, fatal_injuries
FROM (SELECT num_units, avg(injuries_fatal) AS fatal_injuries FROM crash_reports  GROUP BY num_units)
