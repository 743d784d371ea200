WITH a AS (
  SELECT AJBH, min(CASE WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d %H:%M:%S')
                        WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d') END)::DATE AS day
  FROM t_sjkj_rmtj_ajbl GROUP BY 1
), b AS (
  SELECT ID, min(CASE WHEN regexp_full_match(CJSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(CJSJ, '60') THEN substr(CJSJ, 1, 12) || '59' ELSE CJSJ END, '%Y%m%d%H%M%S') END)::DATE AS day
  FROM v_sjxx GROUP BY 1
), x AS (SELECT DISTINCT AJBH, XMMC AS name FROM t_sjkj_rmtj_ajdsr WHERE XMMC <> ''
), y AS (SELECT DISTINCT AJID AS ID, GXRXM AS name FROM v_sjgxr WHERE GXRXM <> '')
SELECT AJBH, ID, count(*) AS shared_names, abs(a.day - b.day)::INTEGER AS days_apart
FROM x JOIN y USING (name) JOIN a USING (AJBH) JOIN b USING (ID)
WHERE abs(a.day - b.day) <= 365
GROUP BY ALL HAVING count(*) >= 2
