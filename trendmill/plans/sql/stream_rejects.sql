-- Invalid and total lines of every dump file with at least one invalid line.
WITH l AS (SELECT path, string_split(line, ' ') AS f FROM dump_lines),
p AS (
    SELECT path,
           CASE WHEN len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
                THEN TRY_CAST(f[3] AS BIGINT) END AS views
    FROM l
)
SELECT path, count(*) FILTER (WHERE views IS NULL) AS rejected, count(*) AS total
FROM p GROUP BY path HAVING count(*) FILTER (WHERE views IS NULL) > 0
