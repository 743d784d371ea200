SELECT DISTINCT * FROM v_sjgxr
