-- Five injury classes: totals and shares of their sum.
WITH t AS (
    SELECT coalesce(sum(injuries_fatal), 0.0) AS t1, coalesce(sum(injuries_incapacitating), 0.0) AS t2,
           coalesce(sum(injuries_non_incapacitating), 0.0) AS t3, coalesce(sum(injuries_reported_not_evident), 0.0) AS t4,
           coalesce(sum(injuries_no_indication), 0.0) AS t5
    FROM crash_reports
), d AS (SELECT *, t1 + t2 + t3 + t4 + t5 AS d5, t1 + t2 + t3 + t4 AS d4 FROM t),
long AS (
    SELECT 'fatal' AS injury_class, t1 AS total, d5, d4 FROM d
    UNION ALL SELECT 'incapacitating', t2, d5, d4 FROM d
    UNION ALL SELECT 'non_incapacitating', t3, d5, d4 FROM d
    UNION ALL SELECT 'reported_not_evident', t4, d5, d4 FROM d
    UNION ALL SELECT 'no_indication', t5, d5, d4 FROM d
)
SELECT injury_class, total, CASE WHEN d5 = 0 THEN 0.0 ELSE total / d5 * 100 END AS pct_of_all FROM long
