-- Police-community cases updated at any known time, every distinct mapped version.
WITH s AS (
  SELECT *,
    CASE WHEN regexp_full_match(GXSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(GXSJ, '60') THEN substr(GXSJ, 1, 12) || '59' ELSE GXSJ END, '%Y%m%d%H%M%S') END AS p_gxsj,
    CASE WHEN regexp_full_match(CJSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(CJSJ, '60') THEN substr(CJSJ, 1, 12) || '59' ELSE CJSJ END, '%Y%m%d%H%M%S') END AS p_cjsj,
    CASE WHEN regexp_full_match(FSSJ, '[0-9]{12}') THEN try_strptime(FSSJ, '%Y%m%d%H%M') END AS p_fssj,
    CASE WHEN regexp_full_match(BLZT, ' *[+-]?[0-9]+ *') THEN try_cast(trim(BLZT) AS INTEGER) END AS b,
    CASE WHEN regexp_full_match(SJZT, ' *[+-]?[0-9]+ *') THEN try_cast(trim(SJZT) AS INTEGER) END AS st
  FROM v_sjxx
), tags AS (SELECT DISTINCT name, code, tag_code FROM t_manage_jmlt_jf_code)
SELECT DISTINCT
  ('0x' || substr(md5('1|' || s.ID), 1, 15))::BIGINT AS id, s.p_cjsj AS create_time, s.p_gxsj AS update_time,
  s.AJBH AS case_num, s.AJMS AS case_description, coalesce(tags.tag_code, s.AJXL) AS case_type,
  '340000000000,340100000000,340122000000' AS place_code, s.FSDD AS place_detail, s.p_fssj AS occurrence_time,
  NULL::VARCHAR AS request, 2 AS method, '-' AS evidence_description, 10101::BIGINT AS create_user_id,
  CASE WHEN s.b IS NULL THEN NULL WHEN s.b = 0 THEN 1 WHEN s.b = 2 THEN 3
       WHEN s.st BETWEEN 1 AND 3 THEN 2 WHEN s.st = 4 THEN 7 WHEN s.st BETWEEN 5 AND 8 THEN 3 END AS status,
  CASE WHEN s.TJZT IS NOT NULL THEN 1 END AS result, 0 AS doc_status, NULL::VARCHAR AS case_resource,
  s.ID AS resource_id, s.CJRXM AS create_user_name, 1 AS case_source, NULL::INTEGER AS case_level,
  NULL::VARCHAR AS involved_people, NULL::INTEGER AS repeat_visit, NULL::INTEGER AS other_situation,
  NULL::VARCHAR AS special_instructions
FROM s LEFT JOIN tags ON s.AJXL = tags.code
WHERE s.p_gxsj IS NOT NULL
