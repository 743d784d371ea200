WITH s AS (
  SELECT LSH, CASE WHEN regexp_full_match(SPSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(SPSJ, '60') THEN substr(SPSJ, 1, 12) || '59' ELSE SPSJ END, '%Y%m%d%H%M%S') END AS t
  FROM v_spjg WHERE LSH IS NOT NULL
)
SELECT LSH, count(*) AS steps, min(t) AS first_step, max(t) AS last_step,
  date_diff('second', min(t), max(t)) / 3600.0 AS span_hours
FROM s GROUP BY LSH
