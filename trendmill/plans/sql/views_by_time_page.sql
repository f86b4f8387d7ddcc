-- Views per hour and title, summed across projects.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL)
SELECT TIMESTAMP '2011-01-01 00:00:00' + to_days(day) + to_hours(hour) AS ts, page,
       CAST(sum(views) AS BIGINT) AS views
FROM k GROUP BY day, hour, page
