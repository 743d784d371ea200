WITH /*cases*/
, links AS (
  SELECT 't_sjkj_rmtj_tjjl' AS child_table, c.case_source FROM t_sjkj_rmtj_tjjl l JOIN cases c ON l.AJBH = c.case_num AND c.case_source <> 2
  UNION ALL SELECT 't_sjkj_rmtj_dcjl', c.case_source FROM t_sjkj_rmtj_dcjl l JOIN cases c ON l.AJBH = c.case_num AND c.case_source <> 2
  UNION ALL SELECT 'v_sjgxr', c.case_source FROM v_sjgxr p JOIN cases c ON p.AJID = c.resource_id AND c.case_source <> 1
  UNION ALL SELECT 'v_spjg', c.case_source FROM v_spjg s JOIN cases c ON s.LSH = c.resource_id AND c.case_source <> 1
)
SELECT child_table, case_source, count(*) AS rows FROM links GROUP BY 1, 2
