-- One-day trend ranking of day 78 over buckets of 3 hours (8 buckets).
WITH k AS (
    SELECT projectcode, page, hour, max(views) AS views
    FROM pageviews WHERE day = 78 GROUP BY ALL
),
b AS (SELECT projectcode, page, hour // 3 AS b, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page ORDER BY b) AS diff FROM b),
s AS (
    SELECT projectcode, page, CAST(sum(views) AS BIGINT) AS total_views,
           sum(CAST(diff AS DOUBLE) / (8 - b)) / sqrt(sum(views)) AS score,
           list(views ORDER BY b) AS vs, list(b ORDER BY b) AS bs
    FROM d GROUP BY ALL
),
r AS (SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, * FROM s)
SELECT CAST(rank AS INTEGER) AS rank, projectcode, page, total_views, score,
       [coalesce(vs[list_position(bs, j::BIGINT)], 0) FOR j IN range(8)] AS series
FROM r WHERE rank <= 10 ORDER BY rank
