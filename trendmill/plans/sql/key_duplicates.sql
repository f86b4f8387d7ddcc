-- Keys stored more than once.
SELECT projectcode, page, day, hour, count(*) AS copies, count(DISTINCT views) AS distinct_views,
       min(views) AS min_views, max(views) AS max_views
FROM pageviews GROUP BY ALL HAVING count(*) > 1
