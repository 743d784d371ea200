-- Age on 2023-08-01 from the birth date inside the ID number.
WITH s AS (SELECT ID, GXRZJH, replace(GXRZJH, ' ', '') AS t FROM v_sjgxr),
d AS (SELECT *, CASE WHEN length(t) = 18 THEN substr(t, 7, 8) WHEN length(t) = 15 THEN '19' || substr(t, 7, 6) END AS digits FROM s),
b AS (
  SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]{8}') AND substr(digits, 1, 4)::INT > 0 THEN
    (make_date(substr(digits, 1, 4)::INT, 1, 1) + to_months(substr(digits, 5, 2)::INT - 1) + to_days(substr(digits, 7, 2)::INT - 1))::DATE END AS birth
  FROM d
)
SELECT ID, GXRZJH,
  CASE WHEN GXRZJH IS NULL THEN NULL
       WHEN birth IS NULL OR birth > DATE '2023-08-01' THEN -1
       ELSE 2023 - year(birth) - CASE WHEN '0801' < strftime(birth, '%m%d') THEN 1 ELSE 0 END END AS age
FROM b
