-- The stored fact table as it is, and the newly loaded rows of hours without any stored row.
WITH l AS (
    SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name, string_split(line, ' ') AS f FROM dump_lines
),
src AS (
    SELECT * FROM l
    WHERE regexp_full_match(name, 'pagecounts-[0-9]{8}-[0-9]{6}\.gz')
      AND NOT EXISTS (SELECT 1 FROM file_overrides o WHERE o.file_name = l.name AND o.replacement_path <> l.path)
),
p AS (
    SELECT path, f[1] AS projectcode, f[2] AS page,
           CASE WHEN len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
                THEN TRY_CAST(f[3] AS BIGINT) END AS views,
           CAST(date_diff('day', DATE '2011-01-01', CAST(try_strptime(substr(name, 12, 8), '%Y%m%d') AS DATE)) AS INTEGER) AS day,
           CAST(substr(name, 21, 2) AS INTEGER) AS hour
    FROM src
),
v AS (SELECT * FROM p WHERE views IS NOT NULL AND day IS NOT NULL),
c AS (SELECT projectcode, page, views, day, hour FROM v WHERE views > 5 AND NOT contains(projectcode, '.')),
n AS (SELECT projectcode, page, max(views) AS views, day, hour FROM c GROUP BY projectcode, page, day, hour)
SELECT projectcode, page, views, day, hour FROM pageviews
UNION ALL
SELECT projectcode, page, views, day, hour FROM n
WHERE NOT EXISTS (SELECT 1 FROM pageviews s WHERE s.day = n.day AND s.hour = n.hour)
