-- Calendar date, month and day of month of each loaded day number.
SELECT day, CAST(DATE '2011-01-01' + day AS DATE) AS date,
       CAST(month(DATE '2011-01-01' + day) AS INTEGER) AS month,
       CAST(dayofmonth(DATE '2011-01-01' + day) AS INTEGER) AS day_of_month
FROM (SELECT DISTINCT day FROM pageviews)
