WITH a AS (
  SELECT SLDW,
    CASE WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d') END AS slrq
  FROM t_sjkj_rmtj_ajbl
)
SELECT count(*) AS rows FROM a JOIN t_twh_code t ON a.SLDW = t.twh
WHERE a.slrq IS NOT NULL
