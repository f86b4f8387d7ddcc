-- Hourly keys per title strictly between 2011-02-01 00:00 and 2011-02-03 00:00.
WITH k AS (
    SELECT DISTINCT projectcode, page, day, hour,
           TIMESTAMP '2011-01-01 00:00:00' + to_days(day) + to_hours(hour) AS ts
    FROM pageviews
)
SELECT page, count(*) AS hours FROM k
WHERE ts > TIMESTAMP '2011-02-01 00:00:00' AND ts < TIMESTAMP '2011-02-03 00:00:00'
GROUP BY page
