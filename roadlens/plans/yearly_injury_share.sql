-- Five-class injury shares within each crash year (NULL year: unparsed dates).
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(crash_date, '(0[1-9]|1[0-2])/(0[1-9]|[12][0-9]|3[01])/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
            THEN try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') END AS crash_ts
    FROM crash_reports
),
yearly AS (SELECT CAST(year(crash_ts) AS INTEGER) AS year, * EXCLUDE (crash_ts) FROM parsed),
t AS (
    SELECT year, coalesce(sum(injuries_fatal), 0.0) AS t1, coalesce(sum(injuries_incapacitating), 0.0) AS t2,
           coalesce(sum(injuries_non_incapacitating), 0.0) AS t3, coalesce(sum(injuries_reported_not_evident), 0.0) AS t4,
           coalesce(sum(injuries_no_indication), 0.0) AS t5
    FROM yearly GROUP BY year
), d AS (SELECT *, t1 + t2 + t3 + t4 + t5 AS d5, t1 + t2 + t3 + t4 AS d4 FROM t),
long AS (
    SELECT year, 'fatal' AS injury_class, t1 AS total, d5, d4 FROM d
    UNION ALL SELECT year, 'incapacitating', t2, d5, d4 FROM d
    UNION ALL SELECT year, 'non_incapacitating', t3, d5, d4 FROM d
    UNION ALL SELECT year, 'reported_not_evident', t4, d5, d4 FROM d
    UNION ALL SELECT year, 'no_indication', t5, d5, d4 FROM d
)
SELECT year, injury_class, total, CASE WHEN d5 = 0 THEN 0.0 ELSE total / d5 * 100 END AS pct_of_year FROM long
