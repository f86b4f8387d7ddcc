-- The ten most viewed pages of each day.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
dd AS (SELECT projectcode, page, day, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL),
r AS (SELECT row_number() OVER (PARTITION BY day ORDER BY views DESC, projectcode, page) AS rank, * FROM dd)
SELECT day, CAST(rank AS INTEGER) AS rank, projectcode, page, views FROM r WHERE rank <= 10
