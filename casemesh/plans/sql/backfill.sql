-- Rows each job of a whole-span backfill writes.
WITH /*cases*/
, people_cf AS (
  SELECT count(*) AS n FROM t_sjkj_rmtj_ajdsr p JOIN cf c ON p.AJBH = c.case_num JOIN v_zd z ON z.LXJP = 'MZ' AND p.MZ = z.DM
), people_jm AS (
  SELECT count(*) AS n FROM (
    SELECT *, CASE WHEN regexp_full_match(GXSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(GXSJ, '60') THEN substr(GXSJ, 1, 12) || '59' ELSE GXSJ END, '%Y%m%d%H%M%S') END AS p_gxsj
    FROM v_sjgxr) p
  LEFT JOIN cases c ON p.AJID = c.resource_id JOIN v_zd z ON z.LXJP = 'MZ' AND p.MZ = z.DM
  WHERE p.p_gxsj IS NOT NULL
), orgs AS (
  SELECT o.id, t.twh FROM t_twh_code t
  JOIN t_organization o ON t.place_code = o.province || ',' || o.city || ',' || o.county || ',' || coalesce(o.town, '') || ',' || coalesce(o.village, '')
), parts_cf AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT c.id, orgs.id FROM cf c JOIN cf_win a ON a.AJBH = c.case_num JOIN orgs ON a.SLDW = orgs.twh WHERE c.id IS NOT NULL)
)
SELECT 't_mediation_case' AS target_table, 2 AS case_source, (SELECT count(*) FROM cf) AS rows_written
UNION ALL SELECT 't_mediation_case', 1, (SELECT count(*) FROM jm_all)
UNION ALL SELECT 't_mediation_case_people', 2, (SELECT n FROM people_cf)
UNION ALL SELECT 't_mediation_case_people', 1, (SELECT n FROM people_jm)
UNION ALL SELECT 't_mediation_case_log', 2, (
  SELECT count(*) FROM cf_recs r JOIN cases c ON r.AJBH = c.case_num
  WHERE r.t IS NOT NULL)
UNION ALL SELECT 't_mediation_case_log', 1, (
  SELECT count(*) FROM jm_steps s JOIN cases c ON s.LSH = c.resource_id
  WHERE s.t IS NOT NULL)
UNION ALL SELECT 't_mediation_participant', 2, (SELECT n FROM parts_cf)
UNION ALL SELECT 't_mediation_participant', 1, (SELECT count(DISTINCT id) FROM jm_all)
