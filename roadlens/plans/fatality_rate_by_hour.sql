-- Crashes, fatal crashes, deaths and deaths per 1,000 crashes per stored hour.
SELECT crash_hour, count(*) AS crash_count, count(*) FILTER (WHERE injuries_fatal > 0) AS fatal_crash_count,
       sum(injuries_fatal) AS fatalities, sum(injuries_fatal) / count(*) * 1000 AS fatalities_per_1000
FROM crash_reports GROUP BY crash_hour
