-- One-day (period 0) and trailing 30-day (period 1) top tens of the whole history under two weightings.
WITH w AS (
    SELECT 'recent' AS weighting, CAST(range AS INTEGER) AS age, CAST(1 AS DOUBLE) / range AS coef FROM range(1, 31)
    UNION ALL
    SELECT 'even', CAST(range AS INTEGER), CAST(1 AS DOUBLE) FROM range(1, 31)
),
k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
dd AS (SELECT projectcode, page, day, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL),
t AS (SELECT CAST(range AS INTEGER) AS target_day FROM range(30, (SELECT max(day) FROM pageviews) + 2)),
c AS (
    SELECT 0 AS period, day AS target_day, projectcode, page, 24 - hour AS age, views,
           views - lag(views) OVER (PARTITION BY projectcode, page, day ORDER BY hour) AS diff
    FROM k
    UNION ALL
    SELECT 1, target_day, projectcode, page, target_day - day, views,
           views - lag(views) OVER (PARTITION BY target_day, projectcode, page ORDER BY day)
    FROM t JOIN dd ON dd.day BETWEEN t.target_day - 30 AND t.target_day - 1
),
s AS (
    SELECT weighting, period, target_day, projectcode, page, CAST(sum(views) AS BIGINT) AS total_views,
           sum(diff * coef) / sqrt(sum(views)) AS score
    FROM c JOIN w USING (age) GROUP BY ALL
),
r AS (
    SELECT row_number() OVER (
        PARTITION BY weighting, period, target_day ORDER BY score DESC NULLS LAST, projectcode, page
    ) AS rank, *
    FROM s
)
SELECT weighting, period, target_day, CAST(rank AS INTEGER) AS rank, projectcode, page, total_views, score
FROM r WHERE rank <= 10
