WITH /*cases*/
SELECT p.AJBH, p.XMMC, c.id AS case_id, c.create_time AS case_create_time
FROM t_sjkj_rmtj_ajdsr p JOIN cf c ON p.AJBH = c.case_num
