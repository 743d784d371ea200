WITH steps AS (
  SELECT DISTINCT LSH, UUID, CZMC,
    CASE WHEN regexp_full_match(SPSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(SPSJ, '60') THEN substr(SPSJ, 1, 12) || '59' ELSE SPSJ END, '%Y%m%d%H%M%S') END AS t
  FROM v_spjg
), moves AS (
  SELECT LSH, CZMC AS from_step, t, lead(CZMC) OVER w AS to_step, lead(t) OVER w AS next_t
  FROM steps WHERE LSH IS NOT NULL AND t IS NOT NULL
  WINDOW w AS (PARTITION BY LSH ORDER BY t, CZMC NULLS FIRST)
)
SELECT from_step, to_step, count(*) AS moves, count(DISTINCT LSH) AS cases, median(epoch(next_t - t) / 3600) AS median_hours
FROM moves WHERE next_t IS NOT NULL GROUP BY ALL
