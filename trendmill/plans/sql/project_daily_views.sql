-- Views and distinct pages per project and day.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL)
SELECT projectcode, day, CAST(sum(views) AS BIGINT) AS views, count(DISTINCT page) AS pages FROM k GROUP BY ALL
