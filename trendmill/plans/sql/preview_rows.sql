-- The first ten keys of day 78 by projectcode, page and hour.
SELECT projectcode, page, max(views) AS views, day, hour FROM pageviews WHERE day = 78
GROUP BY projectcode, page, day, hour ORDER BY projectcode, page, hour LIMIT 10
