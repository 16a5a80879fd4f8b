SELECT from_page, to_page, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves WHERE from_page IS NOT NULL GROUP BY from_page, to_page
