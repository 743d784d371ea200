-- Parties updated at any known time; ages on 2023-08-01; run_ts 2023-08-01 01:00.
WITH /*cases*/
, p AS (
  SELECT *,
    CASE WHEN regexp_full_match(GXSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(GXSJ, '60') THEN substr(GXSJ, 1, 12) || '59' ELSE GXSJ END, '%Y%m%d%H%M%S') END AS p_gxsj,
    CASE WHEN regexp_full_match(CJSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(CJSJ, '60') THEN substr(CJSJ, 1, 12) || '59' ELSE CJSJ END, '%Y%m%d%H%M%S') END AS p_cjsj,
    replace(GXRZJH, ' ', '') AS p_t
  FROM v_sjgxr
), d AS (SELECT *, CASE WHEN length(p_t) = 18 THEN substr(p_t, 7, 8) WHEN length(p_t) = 15 THEN '19' || substr(p_t, 7, 6) END AS p_digits FROM p),
b AS (
  SELECT *, CASE WHEN regexp_full_match(p_digits, '[0-9]{8}') AND substr(p_digits, 1, 4)::INT > 0 THEN
    (make_date(substr(p_digits, 1, 4)::INT, 1, 1) + to_months(substr(p_digits, 5, 2)::INT - 1) + to_days(substr(p_digits, 7, 2)::INT - 1))::DATE END AS p_birth
  FROM d WHERE p_gxsj IS NOT NULL
)
SELECT NULL::BIGINT AS id, b.p_cjsj AS create_time, TIMESTAMP '2023-08-01 01:00:00' AS update_time,
  CASE WHEN b.RYLB IS NULL THEN NULL WHEN b.RYLB = '申请人' THEN 1 ELSE 2 END AS clazz, 0 AS type, b.GXRXM AS name,
  CASE WHEN b.GXRZJLX IS NULL THEN 0 WHEN b.GXRZJLX = '居民身份证' THEN 1 ELSE 2 END AS identity_type,
  b.GXRZJH AS identity_num,
  CASE WHEN b.GXRXB IS NULL THEN 0 WHEN b.GXRXB = '1' THEN 1 ELSE 2 END AS gender,
  to_base64(encode(b.GXRLXFS)) AS phone, NULL::VARCHAR AS place_code, b.GXRDZ AS place_detail,
  NULL::VARCHAR AS credit_code, NULL::VARCHAR AS legal_representative,
  (CASE WHEN b.GXRZJH IS NULL THEN NULL WHEN b.p_birth IS NULL OR b.p_birth > DATE '2023-08-01' THEN -1
        ELSE 2023 - year(b.p_birth) - CASE WHEN '0801' < strftime(b.p_birth, '%m%d') THEN 1 ELSE 0 END END)::VARCHAR AS age,
  z.DM AS nation, b.ZY AS position, c.id AS case_id
FROM b LEFT JOIN cases c ON b.AJID = c.resource_id
JOIN v_zd z ON z.LXJP = 'MZ' AND b.MZ = z.DM
