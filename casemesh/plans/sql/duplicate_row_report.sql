SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM (
SELECT 't_sjkj_rmtj_ajbl' AS table_name, (SELECT count(*) FROM t_sjkj_rmtj_ajbl) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM t_sjkj_rmtj_ajbl)) AS distinct_rows
UNION ALL SELECT 't_sjkj_rmtj_ajdsr', (SELECT count(*) FROM t_sjkj_rmtj_ajdsr), (SELECT count(*) FROM (SELECT DISTINCT * FROM t_sjkj_rmtj_ajdsr))
UNION ALL SELECT 't_sjkj_rmtj_tjjl', (SELECT count(*) FROM t_sjkj_rmtj_tjjl), (SELECT count(*) FROM (SELECT DISTINCT * FROM t_sjkj_rmtj_tjjl))
UNION ALL SELECT 't_sjkj_rmtj_dcjl', (SELECT count(*) FROM t_sjkj_rmtj_dcjl), (SELECT count(*) FROM (SELECT DISTINCT * FROM t_sjkj_rmtj_dcjl))
UNION ALL SELECT 'v_sjxx', (SELECT count(*) FROM v_sjxx), (SELECT count(*) FROM (SELECT DISTINCT * FROM v_sjxx))
UNION ALL SELECT 'v_sjgxr', (SELECT count(*) FROM v_sjgxr), (SELECT count(*) FROM (SELECT DISTINCT * FROM v_sjgxr))
UNION ALL SELECT 'v_spjg', (SELECT count(*) FROM v_spjg), (SELECT count(*) FROM (SELECT DISTINCT * FROM v_spjg))
UNION ALL SELECT 'v_zd', (SELECT count(*) FROM v_zd), (SELECT count(*) FROM (SELECT DISTINCT * FROM v_zd))
UNION ALL SELECT 't_twh_code', (SELECT count(*) FROM t_twh_code), (SELECT count(*) FROM (SELECT DISTINCT * FROM t_twh_code))
UNION ALL SELECT 't_manage_jmlt_jf_code', (SELECT count(*) FROM t_manage_jmlt_jf_code), (SELECT count(*) FROM (SELECT DISTINCT * FROM t_manage_jmlt_jf_code))
)
