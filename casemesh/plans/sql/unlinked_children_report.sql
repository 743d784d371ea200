WITH /*cases*/
, cf_nums AS (SELECT DISTINCT case_num AS k FROM cases WHERE case_source = 2 AND case_num IS NOT NULL),
any_nums AS (SELECT DISTINCT case_num AS k FROM cases WHERE case_num IS NOT NULL),
any_rids AS (SELECT DISTINCT resource_id AS k FROM cases WHERE resource_id IS NOT NULL),
logs AS (SELECT AJBH FROM t_sjkj_rmtj_tjjl UNION ALL SELECT AJBH FROM t_sjkj_rmtj_dcjl)
SELECT 'cf_people' AS kind, count(*) AS rows, count(*) FILTER (WHERE AJBH IS NULL OR AJBH NOT IN (SELECT k FROM cf_nums)) AS unlinked FROM t_sjkj_rmtj_ajdsr
UNION ALL SELECT 'jmlt_people', count(*), count(*) FILTER (WHERE AJID IS NULL OR AJID NOT IN (SELECT k FROM any_rids)) FROM v_sjgxr
UNION ALL SELECT 'cf_logs', count(*), count(*) FILTER (WHERE AJBH IS NULL OR AJBH NOT IN (SELECT k FROM any_nums)) FROM logs
UNION ALL SELECT 'jmlt_logs', count(*), count(*) FILTER (WHERE LSH IS NULL OR LSH NOT IN (SELECT k FROM any_rids)) FROM v_spjg
