-- Each request's target day (D/M/YYYY after trimming spaces) and first day of its window.
WITH r AS (
    SELECT request_id, period, trim(day) AS s FROM report_requests
),
d AS (
    SELECT request_id, period,
           CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
               CAST(try_strptime(split_part(s, '/', 3) || '-' || lpad(split_part(s, '/', 2), 2, '0') || '-'
                                 || lpad(split_part(s, '/', 1), 2, '0'), '%Y-%m-%d') AS DATE) END AS date
    FROM r
)
SELECT request_id, CAST(date_diff('day', DATE '2011-01-01', date) AS INTEGER) AS day_index,
       CAST(CASE WHEN period = 0 THEN date_diff('day', DATE '2011-01-01', date)
                 WHEN period = 1 THEN date_diff('day', DATE '2011-01-01', date) - 30 END AS INTEGER) AS window_start
FROM d
