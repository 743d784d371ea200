-- Age on 2023-08-01 from a yyyy-MM-dd birth date.
WITH b AS (
  SELECT ID, CSRQ, CASE WHEN regexp_full_match(CSRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(CSRQ, '%Y-%m-%d')::DATE END AS birth
  FROM v_sjgxr
)
SELECT ID, CSRQ,
  CASE WHEN CSRQ IS NULL THEN NULL
       WHEN birth IS NULL OR birth > DATE '2023-08-01' THEN -1
       ELSE 2023 - year(birth) - CASE WHEN '0801' < strftime(birth, '%m%d') THEN 1 ELSE 0 END END AS age
FROM b
