-- Five-class injury shares within each weather condition.
WITH t AS (
    SELECT weather_condition, coalesce(sum(injuries_fatal), 0.0) AS t1, coalesce(sum(injuries_incapacitating), 0.0) AS t2,
           coalesce(sum(injuries_non_incapacitating), 0.0) AS t3, coalesce(sum(injuries_reported_not_evident), 0.0) AS t4,
           coalesce(sum(injuries_no_indication), 0.0) AS t5
    FROM crash_reports GROUP BY weather_condition
), d AS (SELECT *, t1 + t2 + t3 + t4 + t5 AS d5, t1 + t2 + t3 + t4 AS d4 FROM t),
long AS (
    SELECT weather_condition, 'fatal' AS injury_class, t1 AS total, d5, d4 FROM d
    UNION ALL SELECT weather_condition, 'incapacitating', t2, d5, d4 FROM d
    UNION ALL SELECT weather_condition, 'non_incapacitating', t3, d5, d4 FROM d
    UNION ALL SELECT weather_condition, 'reported_not_evident', t4, d5, d4 FROM d
    UNION ALL SELECT weather_condition, 'no_indication', t5, d5, d4 FROM d
)
SELECT weather_condition, injury_class, total, CASE WHEN d5 = 0 THEN 0.0 ELSE total / d5 * 100 END AS pct_of_group FROM long
