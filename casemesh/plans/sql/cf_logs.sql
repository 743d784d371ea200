WITH /*cases*/
, recs AS (
  SELECT AJBH, CASE WHEN regexp_full_match(TJRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(TJRQ, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(TJRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(TJRQ, '%Y-%m-%d') END AS t, TJJL AS log_description
  FROM t_sjkj_rmtj_tjjl
  UNION ALL
  SELECT AJBH, CASE WHEN regexp_full_match(DCRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(DCRQ, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(DCRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(DCRQ, '%Y-%m-%d') END, DCJL
  FROM t_sjkj_rmtj_dcjl
)
SELECT NULL::BIGINT AS id, r.t AS create_time, r.t AS update_time, c.id AS case_id, r.log_description
FROM recs r JOIN cases c ON r.AJBH = c.case_num
WHERE r.t IS NOT NULL
