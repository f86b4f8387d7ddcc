-- Trailing 30-day top ten of every target day from 30 to the last loaded day + 1.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
dd AS (SELECT projectcode, page, day, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL),
t AS (SELECT CAST(range AS INTEGER) AS target_day FROM range(30, (SELECT max(day) FROM pageviews) + 2)),
w AS (SELECT t.target_day, dd.* FROM t JOIN dd ON dd.day BETWEEN t.target_day - 30 AND t.target_day - 1),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY target_day, projectcode, page ORDER BY day) AS diff FROM w),
s AS (
    SELECT target_day, projectcode, page, CAST(sum(views) AS BIGINT) AS total_views,
           sum(CAST(diff AS DOUBLE) / (target_day - day)) / sqrt(sum(views)) AS score,
           list(views ORDER BY day) AS vs, list(day ORDER BY day) AS ds
    FROM d GROUP BY ALL
),
r AS (
    SELECT row_number() OVER (PARTITION BY target_day ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, *
    FROM s
)
SELECT target_day, CAST(rank AS INTEGER) AS rank, projectcode, page, total_views, score,
       [coalesce(vs[list_position(ds, (target_day - 30 + j)::INTEGER)], 0) FOR j IN range(30)] AS series
FROM r WHERE rank <= 10 ORDER BY target_day, rank
