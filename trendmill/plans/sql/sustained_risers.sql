-- Runs of at least five consecutive days with rising daily views.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
dd AS (SELECT projectcode, page, day, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL),
f AS (
    SELECT *,
           CASE WHEN lag(day) OVER w = day - 1 AND views > lag(views) OVER w THEN 0 ELSE 1 END AS start
    FROM dd WINDOW w AS (PARTITION BY projectcode, page ORDER BY day)
),
g AS (SELECT *, sum(start) OVER (PARTITION BY projectcode, page ORDER BY day ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT projectcode, page, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS days,
       CAST(arg_max(views, day) - arg_min(views, day) AS BIGINT) AS gain
FROM g GROUP BY projectcode, page, run HAVING count(*) >= 5
