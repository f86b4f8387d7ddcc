-- Pages with rows on day 78 and none on any earlier day, with their views that day.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews WHERE day <= 78 GROUP BY ALL)
SELECT projectcode, page, CAST(sum(views) AS BIGINT) AS views
FROM k GROUP BY projectcode, page HAVING min(day) = 78
