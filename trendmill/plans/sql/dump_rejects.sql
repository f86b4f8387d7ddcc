-- Dump lines that do not parse, unchanged, repeats kept.
WITH l AS (SELECT path, line, string_split(line, ' ') AS f FROM dump_lines),
p AS (
    SELECT path, line,
           CASE WHEN len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
                THEN TRY_CAST(f[3] AS BIGINT) END AS views
    FROM l
)
SELECT path, line FROM p WHERE views IS NULL
