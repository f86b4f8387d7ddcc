-- Each one-day winner's daily views before and after its day, over the loaded days.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page, day ORDER BY hour) AS diff FROM k),
s AS (
    SELECT day, projectcode, page, CAST(sum(views) AS BIGINT) AS views,
           sum(CAST(diff AS DOUBLE) / (24 - hour)) / sqrt(sum(views)) AS score
    FROM d GROUP BY ALL
),
w AS (
    SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY day ORDER BY score DESC NULLS LAST, projectcode, page) <= 10
),
n AS (
    SELECT row_number() OVER (PARTITION BY day ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, * FROM w
),
loaded AS (SELECT DISTINCT day FROM pageviews),
a AS (
    SELECT n.day AS target_day, n.rank, n.projectcode, n.page, n.views AS day_views,
           l.day - n.day AS ahead, coalesce(s.views, 0) AS views
    FROM n CROSS JOIN loaded AS l
    LEFT JOIN s ON s.day = l.day AND s.projectcode = n.projectcode AND s.page = n.page
)
SELECT target_day, CAST(rank AS INTEGER) AS rank, projectcode, page,
       CAST(max(views) FILTER (ahead = -1) AS BIGINT) AS previous_views, day_views,
       CAST(sum(views) FILTER (ahead BETWEEN 1 AND 7) AS BIGINT) AS week_after,
       CAST(min(ahead) FILTER (ahead >= 1 AND views * 2 < day_views) AS INTEGER) AS half_life
FROM a GROUP BY ALL
