-- Lines, views, bytes and bytes per view of each project code.
WITH l AS (SELECT path, string_split(line, ' ') AS f FROM dump_lines),
p AS (
    SELECT f[1] AS projectcode,
           CASE WHEN len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+(\.[0-9]*)?')
                THEN TRY_CAST(split_part(f[3], '.', 1) AS BIGINT) END AS views,
           CASE WHEN len(f) = 4 AND regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS bytes
    FROM l
)
SELECT projectcode, count(*) AS lines, CAST(sum(views) AS BIGINT) AS views, CAST(sum(bytes) AS BIGINT) AS bytes,
       CASE WHEN sum(views) = 0 THEN NULL ELSE CAST(sum(bytes) AS DOUBLE) / CAST(sum(views) AS DOUBLE) END AS bytes_per_view
FROM p WHERE views IS NOT NULL AND bytes IS NOT NULL GROUP BY projectcode
