-- Daily views of every watched page.
WITH m AS (
    SELECT * FROM pageviews p
    WHERE EXISTS (SELECT 1 FROM watch_pages w
                  WHERE w.page = p.page AND (w.projectcode IS NULL OR w.projectcode = p.projectcode))
),
k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM m GROUP BY ALL)
SELECT projectcode, page, day, CAST(sum(views) AS BIGINT) AS views FROM k GROUP BY ALL
