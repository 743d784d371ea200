SELECT ID, FSSJ, CASE WHEN regexp_full_match(FSSJ, '[0-9]{12}') THEN try_strptime(FSSJ, '%Y%m%d%H%M') END AS fssj_ts
FROM v_sjxx
