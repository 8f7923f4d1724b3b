-- Injured people per number of vehicles.
SELECT CAST(row_number() OVER (ORDER BY total_injuries DESC NULLS LAST, num_units ASC NULLS FIRST) AS INTEGER) AS rank,
       num_units, total_injuries
FROM (SELECT num_units, sum(injuries_total) AS total_injuries FROM crash_reports  GROUP BY num_units)
