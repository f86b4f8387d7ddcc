-- The fact table with one row per key, keeping the largest views.
SELECT projectcode, page, max(views) AS views, day, hour FROM pageviews GROUP BY projectcode, page, day, hour
