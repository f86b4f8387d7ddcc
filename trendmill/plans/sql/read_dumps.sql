-- Every valid dump line as typed fields: four single-space fields, the first two
-- non-empty, the third ASCII digits within BIGINT.
WITH l AS (SELECT path, string_split(line, ' ') AS f FROM dump_lines),
p AS (
    SELECT path, f[1] AS projectcode, f[2] AS page,
           CASE WHEN len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
                THEN TRY_CAST(f[3] AS BIGINT) END AS views
    FROM l
)
SELECT path, projectcode, page, views FROM p WHERE views IS NOT NULL
