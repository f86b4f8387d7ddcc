-- Hourly views packed into one row per page and month: 'date:hour=views,…;date:…'.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
d AS (
    SELECT projectcode, page, DATE '2011-01-01' + day::INTEGER AS date, count(*) AS hours, sum(views) AS views,
           string_agg(hour || '=' || views, ',' ORDER BY hour) AS entries
    FROM k GROUP BY projectcode, page, day
)
SELECT projectcode, page, strftime(date, '%Y-%m') AS month, CAST(sum(hours) AS INTEGER) AS hours,
       CAST(sum(views) AS BIGINT) AS total_views, string_agg(day(date) || ':' || entries, ';' ORDER BY date) AS packed
FROM d GROUP BY projectcode, page, month
