-- Per dump file name: listed non-empty, overridden, times logged and still pending.
WITH m AS (
    SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name, size FROM dump_files
),
listed AS (
    SELECT file_name, path FROM m
    WHERE regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}\.gz') AND size > 0
      AND try_strptime(substr(file_name, 12, 8), '%Y%m%d') IS NOT NULL
),
files AS (
    SELECT DISTINCT coalesce(l.file_name, o.file_name) AS file_name, coalesce(o.replacement_path, l.path) AS source_path
    FROM listed l FULL JOIN file_overrides o ON l.file_name = o.file_name
),
sources AS (
    SELECT file_name, source_path,
           CAST(date_diff('day', DATE '2011-01-01', CAST(try_strptime(substr(file_name, 12, 8), '%Y%m%d') AS DATE)) AS INTEGER) AS day,
           CAST(substr(file_name, 21, 2) AS INTEGER) AS hour
    FROM files
),
pending AS (
    SELECT file_name, min(source_path) AS source_path, any_value(day) AS day, any_value(hour) AS hour
    FROM sources
    WHERE regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}\.gz') AND day IS NOT NULL
      AND file_name NOT IN (SELECT file_name FROM loaded_files)
    GROUP BY file_name
)
, names AS (
    SELECT DISTINCT file_name FROM (
        SELECT file_name FROM m UNION ALL SELECT file_name FROM file_overrides UNION ALL SELECT file_name FROM loaded_files
    ) WHERE regexp_full_match(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}\.gz')
)
SELECT n.file_name,
       EXISTS (SELECT 1 FROM m WHERE m.file_name = n.file_name AND m.size > 0) AS listed,
       EXISTS (SELECT 1 FROM file_overrides o WHERE o.file_name = n.file_name) AS overridden,
       (SELECT count(*) FROM loaded_files g WHERE g.file_name = n.file_name) AS times_logged,
       EXISTS (SELECT 1 FROM pending p WHERE p.file_name = n.file_name) AS pending
FROM names n
