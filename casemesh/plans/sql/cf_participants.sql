WITH /*cases*/
, orgs AS (
  SELECT o.id, t.twh FROM t_twh_code t
  JOIN t_organization o ON t.place_code = o.province || ',' || o.city || ',' || o.county || ',' || coalesce(o.town, '') || ',' || coalesce(o.village, '')
)
SELECT DISTINCT NULL::BIGINT AS id, TIMESTAMP '2023-08-01 01:00:00' AS create_time, TIMESTAMP '2023-08-01 01:00:00' AS update_time,
  CASE WHEN orgs.id = 221 THEN 19200 ELSE 10296 END::BIGINT AS user_id, orgs.id AS org_id, c.id AS case_id, 1 AS flag
FROM cf c JOIN cf_win a ON a.AJBH = c.case_num JOIN orgs ON a.SLDW = orgs.twh
WHERE c.id IS NOT NULL
