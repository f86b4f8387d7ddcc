-- Stored trend results to recompute after reloading files that the load log already lists.
WITH l AS (
    SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, string_split(line, ' ') AS f FROM dump_lines
),
src AS (
    SELECT * FROM l
    WHERE regexp_full_match(name, 'pagecounts-[0-9]{8}-[0-9]{6}\.gz')
      AND NOT EXISTS (SELECT 1 FROM file_overrides o WHERE o.file_name = l.name AND o.replacement_path <> l.path)
),
reloaded AS (
    SELECT DISTINCT CAST(date_diff('day', DATE '2011-01-01', CAST(try_strptime(substr(name, 12, 8), '%Y%m%d') AS DATE)) AS INTEGER) AS day
    FROM src
    WHERE try_strptime(substr(name, 12, 8), '%Y%m%d') IS NOT NULL AND name IN (SELECT file_name FROM loaded_files)
)
SELECT DISTINCT mode, target_day FROM (
    SELECT '24h' AS mode, day AS target_day FROM reloaded
    UNION ALL
    SELECT '30d' AS mode, CAST(day + t AS INTEGER) AS target_day FROM reloaded, range(1, 31) r(t)
)
