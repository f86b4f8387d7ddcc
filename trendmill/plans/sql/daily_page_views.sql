-- Daily views and hours with a row per page and day.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL)
SELECT projectcode, page, day, CAST(sum(views) AS BIGINT) AS views, CAST(count(*) AS INTEGER) AS hours
FROM k GROUP BY ALL
