-- Stored rows of the watched titles, each once, repeats of stored rows kept.
SELECT projectcode, page, views, day, hour FROM pageviews p
WHERE EXISTS (SELECT 1 FROM watch_pages w
              WHERE w.page = p.page AND (w.projectcode IS NULL OR w.projectcode = p.projectcode))
