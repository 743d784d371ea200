WITH v AS (
  SELECT 't_sjkj_rmtj_ajbl' AS table_name, 'SLRQ' AS column_name, SLRQ AS x, 'dashed' AS f FROM t_sjkj_rmtj_ajbl
  UNION ALL SELECT 't_sjkj_rmtj_ajbl', 'FSRQ', FSRQ, 'dashed' FROM t_sjkj_rmtj_ajbl
  UNION ALL SELECT 't_sjkj_rmtj_tjjl', 'TJRQ', TJRQ, 'dashed' FROM t_sjkj_rmtj_tjjl
  UNION ALL SELECT 't_sjkj_rmtj_dcjl', 'DCRQ', DCRQ, 'dashed' FROM t_sjkj_rmtj_dcjl
  UNION ALL SELECT 't_sjkj_rmtj_ajdsr', 'DSRLX', DSRLX, 'int' FROM t_sjkj_rmtj_ajdsr
  UNION ALL SELECT 'v_sjxx', 'CJSJ', CJSJ, 'compact' FROM v_sjxx
  UNION ALL SELECT 'v_sjxx', 'GXSJ', GXSJ, 'compact' FROM v_sjxx
  UNION ALL SELECT 'v_sjxx', 'FSSJ', FSSJ, 'minutes' FROM v_sjxx
  UNION ALL SELECT 'v_sjxx', 'BLZT', BLZT, 'int' FROM v_sjxx
  UNION ALL SELECT 'v_sjxx', 'SJZT', SJZT, 'int' FROM v_sjxx
  UNION ALL SELECT 'v_sjgxr', 'CJSJ', CJSJ, 'compact' FROM v_sjgxr
  UNION ALL SELECT 'v_sjgxr', 'GXSJ', GXSJ, 'compact' FROM v_sjgxr
  UNION ALL SELECT 'v_spjg', 'SPSJ', SPSJ, 'compact' FROM v_spjg
), p AS (
  SELECT table_name, column_name, x,
    CASE f
      WHEN 'dashed' THEN (CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(x, '%Y-%m-%d %H:%M:%S')
                               WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(x, '%Y-%m-%d') END) IS NOT NULL
      WHEN 'compact' THEN (CASE WHEN regexp_full_match(x, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(x, '60') THEN substr(x, 1, 12) || '59' ELSE x END, '%Y%m%d%H%M%S') END) IS NOT NULL
      WHEN 'minutes' THEN (CASE WHEN regexp_full_match(x, '[0-9]{12}') THEN try_strptime(x, '%Y%m%d%H%M') END) IS NOT NULL
      ELSE (CASE WHEN regexp_full_match(x, ' *[+-]?[0-9]+ *') THEN try_cast(trim(x) AS INTEGER) END) IS NOT NULL
    END AS ok
  FROM v
)
SELECT table_name, column_name, count(x) AS non_null, count(*) FILTER (WHERE x IS NOT NULL AND NOT ok) AS bad
FROM p GROUP BY 1, 2
