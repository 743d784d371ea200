SELECT a.AJBH, a.SLDW, t.place_code FROM t_sjkj_rmtj_ajbl a JOIN t_twh_code t ON a.SLDW = t.twh
