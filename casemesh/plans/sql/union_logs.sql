SELECT AJBH,
  CASE WHEN regexp_full_match(TJRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(TJRQ, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(TJRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(TJRQ, '%Y-%m-%d') END AS create_time,
  TJJL AS log_description, 'tjjl' AS kind
FROM t_sjkj_rmtj_tjjl
UNION ALL
SELECT AJBH,
  CASE WHEN regexp_full_match(DCRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(DCRQ, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(DCRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(DCRQ, '%Y-%m-%d') END AS create_time,
  DCJL AS log_description, 'dcjl' AS kind
FROM t_sjkj_rmtj_dcjl
