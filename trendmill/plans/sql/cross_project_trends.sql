-- Titles with a positive one-day score on day 78 in at least two projects.
WITH k AS (SELECT projectcode, page, hour, max(views) AS views FROM pageviews WHERE day = 78 GROUP BY ALL),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page ORDER BY hour) AS diff FROM k),
s AS (
    SELECT projectcode, page, CAST(sum(views) AS BIGINT) AS total_views,
           sum(CAST(diff AS DOUBLE) / (24 - hour)) / sqrt(sum(views)) AS score
    FROM d GROUP BY ALL
)
SELECT page, CAST(count(*) AS INTEGER) AS projects, list(projectcode ORDER BY projectcode) AS projectcodes,
       CAST(sum(total_views) AS BIGINT) AS total_views
FROM s WHERE score > 0 GROUP BY page HAVING count(*) >= 2
