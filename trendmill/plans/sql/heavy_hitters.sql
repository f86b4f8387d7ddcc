-- Pages with at least a thousandth of their day's views.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
dd AS (SELECT day, projectcode, page, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL)
SELECT day, projectcode, page, views FROM dd
QUALIFY views >= (sum(views) OVER (PARTITION BY day)) * 0.001::DOUBLE
