-- Non-empty files named pagecounts-YYYYMMDD-HHMMSS.gz with the day and hour of the name.
WITH f AS (SELECT path, size, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM dump_files)
SELECT path, file_name, size,
       CAST(date_diff('day', DATE '2011-01-01', CAST(try_strptime(substr(file_name, 12, 8), '%Y%m%d') AS DATE)) AS INTEGER) AS day,
       CAST(substr(file_name, 21, 2) AS INTEGER) AS hour
FROM f WHERE regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}\.gz') AND size > 0
