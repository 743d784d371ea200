-- Age bands on 2023-08-01 of both feeds' parties, from their ID numbers.
WITH s AS (
  SELECT 'cf' AS feed, DSRZJHM AS n FROM t_sjkj_rmtj_ajdsr UNION ALL SELECT 'jmlt', GXRZJH FROM v_sjgxr
), d AS (SELECT feed, n, replace(n, ' ', '') AS t FROM s),
e AS (SELECT *, CASE WHEN length(t) = 18 THEN substr(t, 7, 8) WHEN length(t) = 15 THEN '19' || substr(t, 7, 6) END AS digits FROM d),
b AS (
  SELECT *, CASE WHEN regexp_full_match(digits, '[0-9]{8}') AND substr(digits, 1, 4)::INT > 0 THEN
    (make_date(substr(digits, 1, 4)::INT, 1, 1) + to_months(substr(digits, 5, 2)::INT - 1) + to_days(substr(digits, 7, 2)::INT - 1))::DATE END AS birth
  FROM e
), a AS (
  SELECT feed, CASE WHEN n IS NULL THEN NULL WHEN birth IS NULL OR birth > DATE '2023-08-01' THEN -1
    ELSE 2023 - year(birth) - CASE WHEN '0801' < strftime(birth, '%m%d') THEN 1 ELSE 0 END END AS age FROM b
)
SELECT feed, CASE WHEN age IS NULL OR age = -1 THEN 'unknown' WHEN age BETWEEN 0 AND 17 THEN '0-17'
  WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44' WHEN age BETWEEN 45 AND 59 THEN '45-59'
  ELSE '60+' END AS band, count(*) AS parties
FROM a GROUP BY 1, 2
