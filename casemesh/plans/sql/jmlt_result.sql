SELECT ID, TJZT, CASE WHEN TJZT IS NOT NULL THEN 1 END AS result FROM v_sjxx
