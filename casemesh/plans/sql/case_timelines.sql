WITH acc AS (
  SELECT AJBH, min(CASE WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d') END) AS accepted
  FROM t_sjkj_rmtj_ajbl WHERE AJBH IS NOT NULL GROUP BY AJBH
), recs AS (
  SELECT AJBH, CASE WHEN regexp_full_match(TJRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(TJRQ, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(TJRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(TJRQ, '%Y-%m-%d') END AS t FROM t_sjkj_rmtj_tjjl
  UNION ALL
  SELECT AJBH, CASE WHEN regexp_full_match(DCRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(DCRQ, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(DCRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(DCRQ, '%Y-%m-%d') END AS t FROM t_sjkj_rmtj_dcjl
)
SELECT acc.AJBH, acc.accepted, count(recs.AJBH) AS records, min(recs.t) AS first_record, max(recs.t) AS last_record,
  count(CASE WHEN recs.t < acc.accepted THEN 1 END) AS records_before_acceptance
FROM acc LEFT JOIN recs ON recs.AJBH = acc.AJBH
GROUP BY acc.AJBH, acc.accepted
