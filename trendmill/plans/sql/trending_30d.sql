-- Trailing-window trend ranking for target day 80: days 50..79, scored on daily sums.
WITH k AS (
    SELECT projectcode, page, day, hour, max(views) AS views
    FROM pageviews WHERE day BETWEEN 50 AND 79 GROUP BY ALL
),
dd AS (SELECT projectcode, page, day, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page ORDER BY day) AS diff FROM dd),
s AS (
    SELECT projectcode, page, CAST(sum(views) AS BIGINT) AS total_views,
           sum(CAST(diff AS DOUBLE) / (80 - day)) / sqrt(sum(views)) AS score,
           list(views ORDER BY day) AS vs, list(day ORDER BY day) AS ds
    FROM d GROUP BY ALL
),
r AS (SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, * FROM s)
SELECT CAST(rank AS INTEGER) AS rank, projectcode, page, total_views, score,
       [coalesce(vs[list_position(ds, (50 + j)::INTEGER)], 0) FOR j IN range(30)] AS series
FROM r WHERE rank <= 10 ORDER BY rank
