WITH a AS (
  SELECT SLDW, AJBH, TJJG,
    CASE WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d') END AS slrq
  FROM t_sjkj_rmtj_ajbl
), k AS (SELECT * FROM a WHERE SLDW IS NOT NULL AND slrq IS NOT NULL)
SELECT SLDW AS committee, year(slrq)::INTEGER AS year, count(DISTINCT AJBH) AS cases,
  count(DISTINCT CASE WHEN TJJG = '成功' THEN AJBH END) AS succeeded,
  count(DISTINCT CASE WHEN TJJG = '不成功' THEN AJBH END) AS failed,
  CASE WHEN count(DISTINCT AJBH) > 0 THEN count(DISTINCT CASE WHEN TJJG = '成功' THEN AJBH END)::DOUBLE / count(DISTINCT AJBH) END AS success_share
FROM k GROUP BY 1, 2
