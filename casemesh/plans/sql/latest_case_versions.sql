WITH v AS (SELECT *, count(*) AS n FROM v_sjxx WHERE ID IS NOT NULL GROUP BY ALL)
SELECT ID, sum(n)::BIGINT AS rows, count(*) AS versions,
  max(CASE WHEN regexp_full_match(GXSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(GXSJ, '60') THEN substr(GXSJ, 1, 12) || '59' ELSE GXSJ END, '%Y%m%d%H%M%S') END) AS latest_update
FROM v GROUP BY ID
