WITH s AS (
  SELECT ID, BLZT, SJZT,
    CASE WHEN regexp_full_match(BLZT, ' *[+-]?[0-9]+ *') THEN try_cast(trim(BLZT) AS INTEGER) END AS b,
    CASE WHEN regexp_full_match(SJZT, ' *[+-]?[0-9]+ *') THEN try_cast(trim(SJZT) AS INTEGER) END AS st
  FROM v_sjxx
)
SELECT ID, BLZT, SJZT,
  CASE WHEN b IS NULL THEN NULL WHEN b = 0 THEN 1 WHEN b = 2 THEN 3
       WHEN st BETWEEN 1 AND 3 THEN 2 WHEN st = 4 THEN 7 WHEN st BETWEEN 5 AND 8 THEN 3 END AS status
FROM s
