WITH /*cases*/
, kept AS (
  SELECT * FROM jm_all WHERE resource_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY resource_id, update_time
    ORDER BY id DESC NULLS LAST, create_time DESC NULLS LAST, case_num DESC NULLS LAST, case_description DESC NULLS LAST,
      case_type DESC NULLS LAST, place_code DESC NULLS LAST, place_detail DESC NULLS LAST, occurrence_time DESC NULLS LAST,
      status DESC NULLS LAST, result DESC NULLS LAST, create_user_name DESC NULLS LAST) = 1
), steps AS (
  SELECT UUID, LSH, CZMC,
    CASE WHEN regexp_full_match(SPSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(SPSJ, '60') THEN substr(SPSJ, 1, 12) || '59' ELSE SPSJ END, '%Y%m%d%H%M%S') END AS step_time
  FROM v_spjg
)
SELECT s.UUID, s.LSH, s.CZMC, s.step_time, k.update_time AS version_time, k.status, k.result
FROM steps s ASOF LEFT JOIN kept k ON s.LSH = k.resource_id AND s.step_time >= k.update_time
