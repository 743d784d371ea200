-- Rows each job writes when loading 2023-07-17 on top of a backfill of everything before it.
WITH /*cases*/
, day_cf AS (SELECT * FROM cf WHERE create_time >= TIMESTAMP '2023-07-17 00:00:00' AND create_time < TIMESTAMP '2023-07-18 00:00:00'),
day_jm AS (SELECT * FROM jm_all WHERE update_time >= TIMESTAMP '2023-07-17 00:00:00' AND update_time < TIMESTAMP '2023-07-18 00:00:00'),
stored_jm AS (
  SELECT * FROM jm_all WHERE resource_id IS NOT NULL AND update_time < TIMESTAMP '2023-07-18 00:00:00'
  QUALIFY row_number() OVER (
    PARTITION BY resource_id
    ORDER BY update_time DESC NULLS LAST, id DESC NULLS LAST, create_time DESC NULLS LAST, update_time DESC NULLS LAST,
      case_num DESC NULLS LAST, case_description DESC NULLS LAST, case_type DESC NULLS LAST, place_code DESC NULLS LAST,
      place_detail DESC NULLS LAST, occurrence_time DESC NULLS LAST, status DESC NULLS LAST, result DESC NULLS LAST,
      create_user_name DESC NULLS LAST) = 1
),
stored AS (
  SELECT id, case_num, resource_id FROM cf WHERE create_time < TIMESTAMP '2023-07-18 00:00:00'
  UNION ALL SELECT id, case_num, resource_id FROM stored_jm
  UNION ALL SELECT id, case_num, resource_id FROM xf
),
orgs AS (
  SELECT o.id, t.twh FROM t_twh_code t
  JOIN t_organization o ON t.place_code = o.province || ',' || o.city || ',' || o.county || ',' || coalesce(o.town, '') || ',' || coalesce(o.village, '')
),
day_units AS (
  SELECT * FROM cf_win WHERE p_slrq >= TIMESTAMP '2023-07-17 00:00:00' AND p_slrq < TIMESTAMP '2023-07-18 00:00:00'
),
p_jm AS (
  SELECT *, CASE WHEN regexp_full_match(GXSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(GXSJ, '60') THEN substr(GXSJ, 1, 12) || '59' ELSE GXSJ END, '%Y%m%d%H%M%S') END AS p_gxsj
  FROM v_sjgxr
)
SELECT 't_mediation_case' AS target_table, 2 AS case_source, (SELECT count(*) FROM day_cf) AS rows_written
UNION ALL SELECT 't_mediation_case', 1, (SELECT count(*) FROM day_jm)
UNION ALL SELECT 't_mediation_case_people', 2, (
  SELECT count(*) FROM t_sjkj_rmtj_ajdsr p JOIN day_cf c ON p.AJBH = c.case_num JOIN v_zd z ON z.LXJP = 'MZ' AND p.MZ = z.DM)
UNION ALL SELECT 't_mediation_case_people', 1, (
  SELECT count(*) FROM p_jm p LEFT JOIN stored c ON p.AJID = c.resource_id JOIN v_zd z ON z.LXJP = 'MZ' AND p.MZ = z.DM
  WHERE p.p_gxsj >= TIMESTAMP '2023-07-17 00:00:00' AND p.p_gxsj < TIMESTAMP '2023-07-18 00:00:00')
UNION ALL SELECT 't_mediation_case_log', 2, (
  SELECT count(*) FROM cf_recs r JOIN stored c ON r.AJBH = c.case_num
  WHERE r.t >= TIMESTAMP '2023-07-17 00:00:00' AND r.t < TIMESTAMP '2023-07-18 00:00:00')
UNION ALL SELECT 't_mediation_case_log', 1, (
  SELECT count(*) FROM jm_steps s JOIN stored c ON s.LSH = c.resource_id
  WHERE s.t >= TIMESTAMP '2023-07-17 00:00:00' AND s.t < TIMESTAMP '2023-07-18 00:00:00')
UNION ALL SELECT 't_mediation_participant', 2, (
  SELECT count(*) FROM (SELECT DISTINCT c.id, orgs.id FROM day_cf c JOIN day_units a ON a.AJBH = c.case_num JOIN orgs ON a.SLDW = orgs.twh WHERE c.id IS NOT NULL))
UNION ALL SELECT 't_mediation_participant', 1, (SELECT count(DISTINCT id) FROM day_jm)
