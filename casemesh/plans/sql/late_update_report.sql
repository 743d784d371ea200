WITH s AS (
  SELECT
    CASE WHEN regexp_full_match(CJSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(CJSJ, '60') THEN substr(CJSJ, 1, 12) || '59' ELSE CJSJ END, '%Y%m%d%H%M%S') END::DATE AS c,
    CASE WHEN regexp_full_match(GXSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(GXSJ, '60') THEN substr(GXSJ, 1, 12) || '59' ELSE GXSJ END, '%Y%m%d%H%M%S') END::DATE AS u
  FROM v_sjxx
)
SELECT u AS update_date, count(*) AS rows, count(CASE WHEN c < u THEN 1 END) AS created_earlier,
  greatest(coalesce(max(date_diff('day', c, u)), 0), 0)::INTEGER AS max_lag_days
FROM s WHERE c IS NOT NULL AND u IS NOT NULL GROUP BY u
