-- Stored rows, distinct (projectcode, page, hour) and distinct pages per day.
SELECT day, count(*) AS stored_rows, count(DISTINCT (projectcode, page, hour)) AS keys,
       count(DISTINCT (projectcode, page)) AS pages
FROM pageviews GROUP BY day
