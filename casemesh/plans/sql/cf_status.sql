SELECT AJBH, TJJG, CASE WHEN TJJG = '不成功' THEN 4 ELSE 3 END AS status FROM t_sjkj_rmtj_ajbl
