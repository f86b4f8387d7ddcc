-- The three top-trending pages of each project on day 78.
WITH k AS (SELECT projectcode, page, hour, max(views) AS views FROM pageviews WHERE day = 78 GROUP BY ALL),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page ORDER BY hour) AS diff FROM k),
s AS (
    SELECT projectcode, page, CAST(sum(views) AS BIGINT) AS total_views,
           sum(CAST(diff AS DOUBLE) / (24 - hour)) / sqrt(sum(views)) AS score
    FROM d GROUP BY ALL
),
r AS (SELECT row_number() OVER (PARTITION BY projectcode ORDER BY score DESC NULLS LAST, page) AS rank, * FROM s)
SELECT projectcode, CAST(rank AS INTEGER) AS rank, page, total_views, score FROM r WHERE rank <= 3
