-- Stored rows strictly after 2011-03-15 12:00, repeats kept.
SELECT projectcode, page, views, ts FROM (
    SELECT *, TIMESTAMP '2011-01-01 00:00:00' + to_days(day) + to_hours(hour) AS ts FROM pageviews
) WHERE ts > TIMESTAMP '2011-03-15 12:00:00'
