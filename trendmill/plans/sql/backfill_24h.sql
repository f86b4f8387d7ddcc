-- One-day top ten of every day with rows, each day ranked on its own rows.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page, day ORDER BY hour) AS diff FROM k),
s AS (
    SELECT day AS target_day, projectcode, page, CAST(sum(views) AS BIGINT) AS total_views,
           sum(CAST(diff AS DOUBLE) / (24 - hour)) / sqrt(sum(views)) AS score,
           list(views ORDER BY hour) AS vs, list(hour ORDER BY hour) AS hs
    FROM d GROUP BY ALL
),
r AS (
    SELECT row_number() OVER (PARTITION BY target_day ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, *
    FROM s
)
SELECT target_day, CAST(rank AS INTEGER) AS rank, projectcode, page, total_views, score,
       [coalesce(vs[list_position(hs, h::INTEGER)], 0) FOR h IN range(24)] AS series
FROM r WHERE rank <= 10 ORDER BY target_day, rank
