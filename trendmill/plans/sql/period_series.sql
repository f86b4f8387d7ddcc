-- Daily views per page for days 40..49; days without rows are absent.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews WHERE day BETWEEN 40 AND 49 GROUP BY ALL)
SELECT projectcode, page, day, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL
