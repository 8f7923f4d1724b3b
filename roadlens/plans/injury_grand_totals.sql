-- Whole-feed sum of each injury class.
SELECT sum(injuries_total) AS injuries_total, sum(injuries_fatal) AS injuries_fatal,
       sum(injuries_incapacitating) AS injuries_incapacitating,
       sum(injuries_non_incapacitating) AS injuries_non_incapacitating,
       sum(injuries_reported_not_evident) AS injuries_reported_not_evident,
       sum(injuries_no_indication) AS injuries_no_indication
FROM crash_reports
