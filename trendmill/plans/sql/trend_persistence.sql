-- Days each page spends in the daily one-day top ten.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page, day ORDER BY hour) AS diff FROM k),
s AS (
    SELECT day AS target_day, projectcode, page,
           sum(CAST(diff AS DOUBLE) / (24 - hour)) / sqrt(sum(views)) AS score
    FROM d GROUP BY ALL
),
r AS (
    SELECT row_number() OVER (PARTITION BY target_day ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, *
    FROM s
)
SELECT projectcode, page, count(*) AS days, min(target_day) AS first_day, max(target_day) AS last_day,
       CAST(min(rank) AS INTEGER) AS best_rank
FROM r WHERE rank <= 10 GROUP BY ALL
