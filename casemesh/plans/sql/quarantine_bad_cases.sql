WITH s AS (
  SELECT ID, GXSJ, CJSJ, BLZT, SJZT,
    CASE WHEN regexp_full_match(GXSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(GXSJ, '60') THEN substr(GXSJ, 1, 12) || '59' ELSE GXSJ END, '%Y%m%d%H%M%S') END AS g,
    CASE WHEN regexp_full_match(CJSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(CJSJ, '60') THEN substr(CJSJ, 1, 12) || '59' ELSE CJSJ END, '%Y%m%d%H%M%S') END AS c,
    CASE WHEN regexp_full_match(BLZT, ' *[+-]?[0-9]+ *') THEN try_cast(trim(BLZT) AS INTEGER) END AS b,
    CASE WHEN regexp_full_match(SJZT, ' *[+-]?[0-9]+ *') THEN try_cast(trim(SJZT) AS INTEGER) END AS st
  FROM v_sjxx
), r AS (
  SELECT ID, GXSJ, CJSJ,
    CASE WHEN ID IS NULL OR ID = '' THEN 'no_id' WHEN g IS NULL OR c IS NULL THEN 'bad_time'
         WHEN (BLZT IS NOT NULL AND b IS NULL) OR (SJZT IS NOT NULL AND st IS NULL) THEN 'bad_code' END AS reason
  FROM s
)
SELECT ID, reason, GXSJ, CJSJ FROM r WHERE reason IS NOT NULL
