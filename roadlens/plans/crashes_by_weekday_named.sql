-- Crashes per stored weekday with its display name (1 = Minggu, Sunday).
SELECT crash_day_of_week,
       CASE crash_day_of_week WHEN 1 THEN 'Minggu' WHEN 2 THEN 'Senin' WHEN 3 THEN 'Selasa' WHEN 4 THEN 'Rabu'
                              WHEN 5 THEN 'Kamis' WHEN 6 THEN 'Jumat' WHEN 7 THEN 'Sabtu' END AS day_name,
       count(*) AS count
FROM crash_reports GROUP BY crash_day_of_week
