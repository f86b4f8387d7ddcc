-- Each key's change against the page's previous hour with a row that day, with its recency weight.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page, day ORDER BY hour) AS diff FROM k)
SELECT projectcode, page, day, hour, views, diff,
       1.0::DOUBLE / (24 - hour) AS coef, diff * (1.0::DOUBLE / (24 - hour)) AS sub_score
FROM d
