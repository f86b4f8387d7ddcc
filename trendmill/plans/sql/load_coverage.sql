-- Every hour of days 0..89: distinct pages stored and whether its file is logged as loaded.
WITH g AS (SELECT CAST(range // 24 AS INTEGER) AS day, CAST(range % 24 AS INTEGER) AS hour FROM range(2160)),
k AS (SELECT day, hour, count(DISTINCT (projectcode, page)) AS keys FROM pageviews GROUP BY day, hour),
lg AS (
    SELECT DISTINCT
           CAST(date_diff('day', DATE '2011-01-01', CAST(try_strptime(substr(file_name, 12, 8), '%Y%m%d') AS DATE)) AS INTEGER) AS day,
           CAST(substr(file_name, 21, 2) AS INTEGER) AS hour
    FROM loaded_files WHERE regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}\.gz')
)
SELECT g.day, g.hour, coalesce(k.keys, 0) AS keys,
       EXISTS (SELECT 1 FROM lg WHERE lg.day = g.day AND lg.hour = g.hour) AS logged
FROM g LEFT JOIN k USING (day, hour)
