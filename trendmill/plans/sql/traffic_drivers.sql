-- The five pages of each project whose daily views changed most since the loaded day before.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
dd AS (SELECT projectcode, page, day, sum(views) AS views FROM k GROUP BY ALL),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM (SELECT DISTINCT day FROM pageviews)),
seen AS (
  SELECT d.day, d.previous_day, p.projectcode, p.page FROM days d JOIN dd p ON p.day IN (d.day, d.previous_day)
  WHERE d.previous_day IS NOT NULL GROUP BY ALL
),
changes AS (
  SELECT s.*, coalesce(old.views, 0) AS previous_views, coalesce(new.views, 0) AS views,
    coalesce(new.views, 0) - coalesce(old.views, 0) AS change
  FROM seen s
  LEFT JOIN dd new ON (new.projectcode, new.page, new.day) = (s.projectcode, s.page, s.day)
  LEFT JOIN dd old ON (old.projectcode, old.page, old.day) = (s.projectcode, s.page, s.previous_day)
),
totals AS (SELECT *, sum(change) OVER (PARTITION BY day, projectcode) AS project_change FROM changes)
SELECT day, projectcode, CAST(row_number() OVER (PARTITION BY day, projectcode ORDER BY abs(change) DESC, page) AS INT) AS rank,
  page, previous_day, CAST(previous_views AS BIGINT) AS previous_views, CAST(views AS BIGINT) AS views,
  CAST(change AS BIGINT) AS change, CAST(project_change AS BIGINT) AS project_change
FROM totals WHERE change <> 0 QUALIFY rank <= 5
