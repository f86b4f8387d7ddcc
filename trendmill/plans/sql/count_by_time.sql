-- Distinct pages recorded in each loaded hour.
SELECT TIMESTAMP '2011-01-01 00:00:00' + to_days(day) + to_hours(hour) AS ts,
       count(DISTINCT (projectcode, page)) AS pages
FROM pageviews GROUP BY day, hour
