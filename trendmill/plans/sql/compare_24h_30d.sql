-- Pages in both the one-day top ten of day 78 and the 30-day top ten of target day 79.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews WHERE day BETWEEN 49 AND 78 GROUP BY ALL),
h AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page ORDER BY hour) AS diff FROM k WHERE day = 78),
hs AS (
    SELECT projectcode, page, sum(CAST(diff AS DOUBLE) / (24 - hour)) / sqrt(sum(views)) AS score
    FROM h GROUP BY ALL
),
hr AS (SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, * FROM hs),
dd AS (SELECT projectcode, page, day, sum(views) AS views FROM k GROUP BY ALL),
dl AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page ORDER BY day) AS diff FROM dd),
ds AS (
    SELECT projectcode, page, sum(CAST(diff AS DOUBLE) / (79 - day)) / sqrt(sum(views)) AS score
    FROM dl GROUP BY ALL
),
dr AS (SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, * FROM ds)
SELECT hr.projectcode, hr.page, CAST(hr.rank AS INTEGER) AS rank_24h, CAST(dr.rank AS INTEGER) AS rank_30d
FROM hr JOIN dr USING (projectcode, page)
WHERE hr.rank <= 10 AND dr.rank <= 10
