-- Day and hour of each name containing pagecounts-YYYYMMDD-HH; the year is taken as 2011.
WITH f AS (
    SELECT path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), 'pagecounts-([0-9]{8})-([0-9]{2})', ['d', 'h']) AS m
    FROM dump_files
    WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), 'pagecounts-[0-9]{8}-[0-9]{2}')
)
SELECT path,
       CAST(date_diff('day', DATE '2011-01-01', CAST(try_strptime('2011' || substr(m.d, 5, 4), '%Y%m%d') AS DATE)) AS INTEGER) AS day,
       CASE WHEN CAST(m.h AS INTEGER) <= 23 THEN CAST(m.h AS INTEGER) END AS hour
FROM f
