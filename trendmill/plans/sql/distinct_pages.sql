-- Distinct pages with a row on day 78.
SELECT DISTINCT projectcode, page FROM pageviews WHERE day = 78
