-- Distinct intersection flags.
SELECT DISTINCT intersection_related_i FROM crash_reports
