-- The stored one-day ranking of day 78 as read back from CSV: series as h00..h23.
WITH k AS (
    SELECT projectcode, page, day, hour, max(views) AS views
    FROM pageviews WHERE day = 78
    GROUP BY ALL
),
d AS (
    SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page ORDER BY hour) AS diff
    FROM k
),
s AS (
    SELECT projectcode, page,
           CAST(sum(views) AS BIGINT) AS total_views,
           sum(CAST(diff AS DOUBLE) / (24 - hour)) / sqrt(sum(views)) AS score,
           list(views ORDER BY hour) AS vs, list(hour ORDER BY hour) AS hs
    FROM d GROUP BY ALL
),
r AS (
    SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, *
    FROM s
),
b AS (
    SELECT CAST(rank AS INTEGER) AS rank, projectcode, page, total_views, score,
           [coalesce(vs[list_position(hs, h::INTEGER)], 0) FOR h IN range(24)] AS series
    FROM r WHERE rank <= 10
)
SELECT rank, projectcode, page, total_views, score,
       series[1] AS h00,
       series[2] AS h01,
       series[3] AS h02,
       series[4] AS h03,
       series[5] AS h04,
       series[6] AS h05,
       series[7] AS h06,
       series[8] AS h07,
       series[9] AS h08,
       series[10] AS h09,
       series[11] AS h10,
       series[12] AS h11,
       series[13] AS h12,
       series[14] AS h13,
       series[15] AS h14,
       series[16] AS h15,
       series[17] AS h16,
       series[18] AS h17,
       series[19] AS h18,
       series[20] AS h19,
       series[21] AS h20,
       series[22] AS h21,
       series[23] AS h22,
       series[24] AS h23
FROM b ORDER BY rank
