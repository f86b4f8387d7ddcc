-- Stored rows of days 70..72, repeats kept.
SELECT projectcode, page, views, day, hour FROM pageviews WHERE day BETWEEN 70 AND 72
