SELECT 't_sjkj_rmtj_ajbl' AS table_name, (SELECT count(*) FROM t_sjkj_rmtj_ajbl) AS rows_copied
UNION ALL SELECT 't_sjkj_rmtj_ajdsr', (SELECT count(*) FROM t_sjkj_rmtj_ajdsr)
UNION ALL SELECT 't_sjkj_rmtj_tjjl', (SELECT count(*) FROM t_sjkj_rmtj_tjjl)
UNION ALL SELECT 't_sjkj_rmtj_dcjl', (SELECT count(*) FROM t_sjkj_rmtj_dcjl)
UNION ALL SELECT 'v_sjxx', (SELECT count(*) FROM v_sjxx)
UNION ALL SELECT 'v_sjgxr', (SELECT count(*) FROM v_sjgxr)
UNION ALL SELECT 'v_spjg', (SELECT count(*) FROM v_spjg)
UNION ALL SELECT 'v_zd', (SELECT count(*) FROM v_zd)
