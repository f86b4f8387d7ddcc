-- Valid dump lines with byte counts; views may carry a decimal part, which is dropped.
WITH l AS (SELECT path, string_split(line, ' ') AS f FROM dump_lines),
p AS (
    SELECT path, f[1] AS projectcode, f[2] AS page,
           CASE WHEN len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(split_part(f[3], '.', 1) AS BIGINT) END AS views,
           CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS bytes
    FROM l
)
SELECT path, projectcode, page, views, bytes FROM p WHERE views IS NOT NULL AND bytes IS NOT NULL
