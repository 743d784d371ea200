-- Newest mapped version per case id of every police-community row with an id and a readable update time.
WITH /*cases*/
, streamed AS (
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
  WHERE s.ID IS NOT NULL AND s.p_gxsj IS NOT NULL
)
SELECT * FROM streamed
QUALIFY row_number() OVER (
  PARTITION BY resource_id
  ORDER BY update_time DESC NULLS LAST, id DESC NULLS LAST, create_time DESC NULLS LAST, update_time DESC NULLS LAST,
    case_num DESC NULLS LAST, case_description DESC NULLS LAST, case_type DESC NULLS LAST, place_code DESC NULLS LAST,
    place_detail DESC NULLS LAST, occurrence_time DESC NULLS LAST, status DESC NULLS LAST, result DESC NULLS LAST,
    create_user_name DESC NULLS LAST) = 1
