-- For each one-day winner, the five rising pages of that day whose hourly views correlate best with its own.
WITH k AS (SELECT projectcode, page, day, hour, max(views) AS views FROM pageviews GROUP BY ALL),
d AS (SELECT *, views - lag(views) OVER (PARTITION BY projectcode, page, day ORDER BY hour) AS diff FROM k),
s AS (
    SELECT day, projectcode, page, sum(views) AS total,
           sum(CAST(diff AS DOUBLE) / (24 - hour)) / sqrt(sum(views)) AS score,
           list(views ORDER BY hour) AS vs, list(hour ORDER BY hour) AS hs
    FROM d GROUP BY ALL
),
r AS (
    SELECT row_number() OVER (PARTITION BY day ORDER BY score DESC NULLS LAST, projectcode, page) AS rank, *,
           [coalesce(vs[list_position(hs, h::INTEGER)], 0)::DOUBLE - total / 24.0 FOR h IN range(24)] AS away
    FROM s
),
p AS (
    SELECT w.day, w.rank, w.projectcode, w.page, c.projectcode AS other_project, c.page AS other_page, c.total,
           round(list_inner_product(w.away, c.away)
                 / sqrt(list_inner_product(w.away, w.away) * list_inner_product(c.away, c.away)), 6) AS similarity
    FROM r AS w JOIN r AS c ON w.day = c.day AND (w.projectcode, w.page) <> (c.projectcode, c.page)
    WHERE w.rank <= 10 AND c.score > 0
),
o AS (
    SELECT row_number() OVER (
        PARTITION BY day, rank ORDER BY similarity DESC, total DESC, other_project, other_page
    ) AS companion_rank, *
    FROM p WHERE similarity > 0
)
SELECT day AS target_day, CAST(rank AS INTEGER) AS rank, CAST(companion_rank AS INTEGER) AS companion_rank,
       projectcode, page, other_project AS companion_projectcode, other_page AS companion_page, similarity
FROM o WHERE companion_rank <= 5
