-- Full timestamp of each name containing pagecounts-YYYYMMDD-HHMMSS.
WITH f AS (
    SELECT path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), 'pagecounts-([0-9]{8})-([0-9]{6})', ['d', 't']) AS m
    FROM dump_files
    WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), 'pagecounts-[0-9]{8}-[0-9]{6}')
)
SELECT path, try_strptime(m.d || m.t, '%Y%m%d%H%M%S') AS ts FROM f
