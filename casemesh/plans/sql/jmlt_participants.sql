WITH /*cases*/
SELECT DISTINCT NULL::BIGINT AS id, TIMESTAMP '2023-08-01 01:00:00' AS create_time, TIMESTAMP '2023-08-01 01:00:00' AS update_time,
  12310::BIGINT AS user_id, 203::BIGINT AS org_id, id AS case_id, 1 AS flag
FROM jm_all WHERE id IS NOT NULL
