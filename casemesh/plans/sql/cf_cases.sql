-- Committee-feed cases accepted at any known time, mapped to the case schema.
WITH a AS (
  SELECT *,
    CASE WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(SLRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(SLRQ, '%Y-%m-%d') END AS p_slrq,
    CASE WHEN regexp_full_match(FSRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(FSRQ, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(FSRQ, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(FSRQ, '%Y-%m-%d') END AS p_fsrq
  FROM t_sjkj_rmtj_ajbl
)
SELECT DISTINCT
  ('0x' || substr(md5('2|' || a.AJBH), 1, 15))::BIGINT AS id, a.p_slrq AS create_time,
  TIMESTAMP '2023-08-01 01:00:00' AS update_time, a.AJBH AS case_num, a.JFJJ AS case_description,
  a.JFLX AS case_type, t.place_code, a.XZQH AS place_detail, a.p_fsrq AS occurrence_time,
  NULL::VARCHAR AS request, 2 AS method, NULL::VARCHAR AS evidence_description, 10101::BIGINT AS create_user_id,
  CASE WHEN a.TJJG = '不成功' THEN 4 ELSE 3 END AS status, NULL::INTEGER AS result, 0 AS doc_status,
  NULL::VARCHAR AS case_resource, a.SLDW AS resource_id, a.TJY AS create_user_name, 2 AS case_source,
  NULL::INTEGER AS case_level, NULL::VARCHAR AS involved_people, NULL::INTEGER AS repeat_visit,
  NULL::INTEGER AS other_situation, NULL::VARCHAR AS special_instructions
FROM a JOIN t_twh_code t ON a.SLDW = t.twh
WHERE a.p_slrq IS NOT NULL
