-- Share of each project's views per hour of day.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
h AS (SELECT projectcode, hour, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL)
SELECT projectcode, hour, views, views / sum(views) OVER (PARTITION BY projectcode) AS share FROM h
