WITH /*cases*/
, k AS (
  SELECT DISTINCT case_source, CASE WHEN case_source = 1 THEN resource_id ELSE case_num END AS natural_key FROM case_versions
), i AS (
  SELECT case_source, natural_key, ('0x' || substr(md5(case_source::VARCHAR || '|' || natural_key), 1, 15))::BIGINT AS id FROM k
)
SELECT case_source, natural_key, id,
  coalesce(id IN (SELECT id FROM i WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false) AS collides
FROM i
