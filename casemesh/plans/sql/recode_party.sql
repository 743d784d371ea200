SELECT ID,
  CASE WHEN RYLB IS NULL THEN NULL WHEN RYLB = '申请人' THEN 1 ELSE 2 END AS clazz,
  CASE WHEN GXRZJLX IS NULL THEN 0 WHEN GXRZJLX = '居民身份证' THEN 1 ELSE 2 END AS identity_type,
  CASE WHEN GXRXB IS NULL THEN 0 WHEN GXRXB = '1' THEN 1 ELSE 2 END AS gender
FROM v_sjgxr
