SELECT AJBH, DSRLX,
  CASE WHEN regexp_full_match(DSRLX, ' *[+-]?[0-9]+ *') THEN try_cast(trim(DSRLX) AS INTEGER) END AS party_type
FROM t_sjkj_rmtj_ajdsr
