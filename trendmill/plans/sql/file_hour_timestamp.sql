-- Timestamp of the hour each name containing pagecounts-YYYYMMDD-HH states.
WITH f AS (
    SELECT path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), 'pagecounts-([0-9]{8})-([0-9]{2})', ['d', 'h']) AS m
    FROM dump_files
    WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), 'pagecounts-[0-9]{8}-[0-9]{2}')
)
SELECT path, try_strptime(m.d || m.h, '%Y%m%d%H') AS ts FROM f
