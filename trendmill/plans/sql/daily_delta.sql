-- Each page's daily views minus those of its previous day with a row.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
dd AS (SELECT projectcode, page, day, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL)
SELECT projectcode, page, day, views,
       views - lag(views) OVER (PARTITION BY projectcode, page ORDER BY day) AS diff
FROM dd
