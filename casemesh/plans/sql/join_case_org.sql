WITH /*cases*/
, orgs AS (
  SELECT o.id, t.twh FROM t_twh_code t
  JOIN t_organization o ON t.place_code = o.province || ',' || o.city || ',' || o.county || ',' || coalesce(o.town, '') || ',' || coalesce(o.village, '')
)
SELECT DISTINCT c.id AS case_id, orgs.id AS org_id FROM cf c JOIN cf_win a ON a.AJBH = c.case_num JOIN orgs ON a.SLDW = orgs.twh
