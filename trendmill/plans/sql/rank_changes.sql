-- Day-over-day rank movement of the daily one-day top ten.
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
),
b AS (SELECT target_day, CAST(rank AS INTEGER) AS rank, projectcode, page FROM r WHERE rank <= 10)
SELECT b.target_day, b.rank, b.projectcode, b.page,
       p.rank AS previous_rank, CAST(p.rank - b.rank AS INTEGER) AS change
FROM b LEFT JOIN b AS p
  ON p.projectcode = b.projectcode AND p.page = b.page AND p.target_day = b.target_day - 1
ORDER BY b.target_day, b.rank
