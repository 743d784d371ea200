WITH /*cases*/
, kept AS (
  SELECT * FROM jm_all WHERE resource_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY resource_id, update_time
    ORDER BY id DESC NULLS LAST, create_time DESC NULLS LAST, case_num DESC NULLS LAST, case_description DESC NULLS LAST,
      case_type DESC NULLS LAST, place_code DESC NULLS LAST, place_detail DESC NULLS LAST, occurrence_time DESC NULLS LAST,
      status DESC NULLS LAST, result DESC NULLS LAST, create_user_name DESC NULLS LAST) = 1
)
SELECT *, lead(update_time) OVER (PARTITION BY resource_id ORDER BY update_time) AS valid_to FROM kept
