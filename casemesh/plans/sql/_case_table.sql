-- Shared definitions: the case rows of the three feeds over all time
-- (run_ts 2023-08-01 01:00:00), and the case table those loads leave.
cf_src AS (
  SELECT *,
    CASE WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d') END AS p_slrq,
    CASE WHEN regexp_full_match(FSRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FSRQ, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(FSRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(FSRQ, '%Y-%m-%d') END AS p_fsrq
  FROM t_sjkj_rmtj_ajbl
),
cf_win AS (
  SELECT * FROM cf_src WHERE p_slrq IS NOT NULL
),
cf AS (
  SELECT DISTINCT
    ('0x' || substr(md5('2|' || a.AJBH), 1, 15))::BIGINT AS id, a.p_slrq AS create_time,
    TIMESTAMP '2023-08-01 01:00:00' AS update_time, a.AJBH AS case_num, a.JFJJ AS case_description,
    a.JFLX AS case_type, t.place_code, a.XZQH AS place_detail, a.p_fsrq AS occurrence_time,
    NULL::VARCHAR AS request, 2 AS method, NULL::VARCHAR AS evidence_description, 10101::BIGINT AS create_user_id,
    CASE WHEN a.TJJG = '不成功' THEN 4 ELSE 3 END AS status, NULL::INTEGER AS result, 0 AS doc_status,
    NULL::VARCHAR AS case_resource, a.SLDW AS resource_id, a.TJY AS create_user_name, 2 AS case_source,
    NULL::INTEGER AS case_level, NULL::VARCHAR AS involved_people, NULL::INTEGER AS repeat_visit,
    NULL::INTEGER AS other_situation, NULL::VARCHAR AS special_instructions
  FROM cf_win a JOIN t_twh_code t ON a.SLDW = t.twh
),
jm_src AS (
  SELECT *,
    CASE WHEN regexp_full_match(GXSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(GXSJ, '60') THEN substr(GXSJ, 1, 12) || '59' ELSE GXSJ END, '%Y%m%d%H%M%S') END AS p_gxsj,
    CASE WHEN regexp_full_match(CJSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(CJSJ, '60') THEN substr(CJSJ, 1, 12) || '59' ELSE CJSJ END, '%Y%m%d%H%M%S') END AS p_cjsj,
    CASE WHEN regexp_full_match(FSSJ, '[0-9]{12}') THEN try_strptime(FSSJ, '%Y%m%d%H%M') END AS p_fssj,
    CASE WHEN regexp_full_match(BLZT, ' *[+-]?[0-9]+ *') THEN try_cast(trim(BLZT) AS INTEGER) END AS p_b,
    CASE WHEN regexp_full_match(SJZT, ' *[+-]?[0-9]+ *') THEN try_cast(trim(SJZT) AS INTEGER) END AS p_s
  FROM v_sjxx
),
jm_tags AS (SELECT DISTINCT name, code, tag_code FROM t_manage_jmlt_jf_code),
jm_all AS (
  SELECT DISTINCT
    ('0x' || substr(md5('1|' || s.ID), 1, 15))::BIGINT AS id, s.p_cjsj AS create_time, s.p_gxsj AS update_time,
    s.AJBH AS case_num, s.AJMS AS case_description, coalesce(jm_tags.tag_code, s.AJXL) AS case_type,
    '340000000000,340100000000,340122000000' AS place_code, s.FSDD AS place_detail, s.p_fssj AS occurrence_time,
    NULL::VARCHAR AS request, 2 AS method, '-' AS evidence_description, 10101::BIGINT AS create_user_id,
    CASE WHEN s.p_b IS NULL THEN NULL WHEN s.p_b = 0 THEN 1 WHEN s.p_b = 2 THEN 3
         WHEN s.p_s BETWEEN 1 AND 3 THEN 2 WHEN s.p_s = 4 THEN 7 WHEN s.p_s BETWEEN 5 AND 8 THEN 3 END AS status,
    CASE WHEN s.TJZT IS NOT NULL THEN 1 END AS result, 0 AS doc_status, NULL::VARCHAR AS case_resource,
    s.ID AS resource_id, s.CJRXM AS create_user_name, 1 AS case_source, NULL::INTEGER AS case_level,
    NULL::VARCHAR AS involved_people, NULL::INTEGER AS repeat_visit, NULL::INTEGER AS other_situation,
    NULL::VARCHAR AS special_instructions
  FROM jm_src s LEFT JOIN jm_tags ON s.AJXL = jm_tags.code
  WHERE s.p_gxsj IS NOT NULL
),
jm AS (
  SELECT * FROM jm_all WHERE resource_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY resource_id
    ORDER BY update_time DESC NULLS LAST, id DESC NULLS LAST, create_time DESC NULLS LAST, update_time DESC NULLS LAST,
      case_num DESC NULLS LAST, case_description DESC NULLS LAST, case_type DESC NULLS LAST, place_code DESC NULLS LAST,
      place_detail DESC NULLS LAST, occurrence_time DESC NULLS LAST, status DESC NULLS LAST, result DESC NULLS LAST,
      create_user_name DESC NULLS LAST) = 1
),
xf_data AS (
  SELECT * FROM xf_sheet_rows
  WHERE row_num <> 0 AND NOT list_bool_and(list_transform(cells, lambda x: x IS NULL OR x = ''))
),
xf_latest AS (
  SELECT * FROM xf_data WHERE cells[4] IS NOT NULL AND cells[4] <> ''
  QUALIFY row_number() OVER (PARTITION BY cells[4] ORDER BY file DESC, sheet DESC, row_num DESC) = 1
),
gaz AS (
  SELECT DISTINCT DM AS code, MC AS name,
    CASE WHEN substr(DM, 3) = '0000000000' THEN 1 WHEN substr(DM, 5) = '00000000' THEN 2
         WHEN substr(DM, 7) = '000000' THEN 3 WHEN substr(DM, 10) = '000' THEN 4 ELSE 5 END AS level
  FROM v_zd WHERE LXJP = 'XZQH' AND regexp_full_match(DM, '[0-9]{12}') AND MC IS NOT NULL AND MC <> ''
),
addr AS (SELECT DISTINCT cells[8] AS address FROM xf_sheet_rows WHERE row_num > 0 AND cells[8] IS NOT NULL),
cand AS (
  SELECT DISTINCT a.address, g.code, g.level, length(g.name) AS name_len
  FROM addr a JOIN gaz g ON contains(a.address, g.name)
),
cand_codes AS (SELECT DISTINCT address, code FROM cand),
anc AS (
  SELECT c.address, c.code, count(DISTINCT p.code) AS ancestors
  FROM (SELECT DISTINCT address, code, level FROM cand) c
  JOIN cand_codes p ON p.address = c.address AND p.code IN (
    CASE WHEN c.level > 1 THEN rpad(substr(c.code, 1, 2), 12, '0') END,
    CASE WHEN c.level > 2 THEN rpad(substr(c.code, 1, 4), 12, '0') END,
    CASE WHEN c.level > 3 THEN rpad(substr(c.code, 1, 6), 12, '0') END,
    CASE WHEN c.level > 4 THEN rpad(substr(c.code, 1, 9), 12, '0') END)
  GROUP BY 1, 2
),
best AS (
  SELECT c.address, c.code, c.level FROM cand c LEFT JOIN anc ON anc.address = c.address AND anc.code = c.code
  QUALIFY row_number() OVER (PARTITION BY c.address ORDER BY coalesce(anc.ancestors, 0) DESC, c.name_len DESC, c.level DESC, c.code::BIGINT ASC) = 1
),
resolved AS (
  SELECT a.address, CASE WHEN b.code IS NULL THEN '' ELSE concat_ws(',',
    CASE WHEN b.level > 1 THEN rpad(substr(b.code, 1, 2), 12, '0') WHEN b.level = 1 THEN b.code ELSE '' END,
    CASE WHEN b.level > 2 THEN rpad(substr(b.code, 1, 4), 12, '0') WHEN b.level = 2 THEN b.code ELSE '' END,
    CASE WHEN b.level > 3 THEN rpad(substr(b.code, 1, 6), 12, '0') WHEN b.level = 3 THEN b.code ELSE '' END,
    CASE WHEN b.level > 4 THEN rpad(substr(b.code, 1, 9), 12, '0') WHEN b.level = 4 THEN b.code ELSE '' END,
    CASE WHEN b.level = 5 THEN b.code ELSE '' END) END AS place_code
  FROM addr a LEFT JOIN best b ON a.address = b.address
),
xf AS (
  SELECT ('0x' || substr(md5('7|' || x.cells[4]), 1, 15))::BIGINT AS id,
    TIMESTAMP '2023-08-01 01:00:00' AS create_time, TIMESTAMP '2023-08-01 01:00:00' AS update_time,
    x.cells[4] AS case_num, x.cells[19] AS case_description, x.cells[13] AS case_type,
    r.place_code, x.cells[8] AS place_detail, NULL::TIMESTAMP AS occurrence_time, NULL::VARCHAR AS request,
    2 AS method, NULL::VARCHAR AS evidence_description, NULL::BIGINT AS create_user_id,
    CASE WHEN regexp_full_match(x.cells[10], ' *[+-]?[0-9]+ *') THEN try_cast(trim(x.cells[10]) AS INTEGER) END AS status,
    NULL::INTEGER AS result, NULL::INTEGER AS doc_status, NULL::VARCHAR AS case_resource, x.cells[8] AS resource_id,
    x.cells[15] AS create_user_name, 7 AS case_source, NULL::INTEGER AS case_level, NULL::VARCHAR AS involved_people,
    NULL::INTEGER AS repeat_visit, NULL::INTEGER AS other_situation, NULL::VARCHAR AS special_instructions
  FROM xf_latest x LEFT JOIN resolved r ON x.cells[8] = r.address
),
cases AS (SELECT * FROM cf UNION ALL SELECT * FROM jm UNION ALL SELECT * FROM xf),
case_versions AS (SELECT * FROM cf UNION ALL SELECT * FROM jm_all UNION ALL SELECT * FROM xf),
cf_recs AS (
  SELECT AJBH, CASE WHEN regexp_full_match(TJRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(TJRQ, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(TJRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(TJRQ, '%Y-%m-%d') END AS t, TJJL AS log_description
  FROM t_sjkj_rmtj_tjjl
  UNION ALL
  SELECT AJBH, CASE WHEN regexp_full_match(DCRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(DCRQ, '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match(DCRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(DCRQ, '%Y-%m-%d') END, DCJL
  FROM t_sjkj_rmtj_dcjl
),
jm_steps AS (
  SELECT LSH, CZMC, CASE WHEN regexp_full_match(SPSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(SPSJ, '60') THEN substr(SPSJ, 1, 12) || '59' ELSE SPSJ END, '%Y%m%d%H%M%S') END AS t
  FROM v_spjg
),
-- the log table a whole-span backfill leaves (children see the cases of all feeds)
loaded_logs AS (
  SELECT NULL::BIGINT AS id, r.t AS create_time, r.t AS update_time, c.id AS case_id, r.log_description
  FROM cf_recs r JOIN cases c ON r.AJBH = c.case_num
  WHERE r.t IS NOT NULL
  UNION ALL
  SELECT NULL::BIGINT, s.t, s.t, c.id, s.CZMC FROM jm_steps s JOIN cases c ON s.LSH = c.resource_id
  WHERE s.t IS NOT NULL
)
