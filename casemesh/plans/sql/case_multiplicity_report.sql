WITH /*cases*/
SELECT case_source, CASE WHEN case_source = 1 THEN resource_id ELSE case_num END AS natural_key, count(*) AS rows
FROM case_versions GROUP BY 1, 2 HAVING count(*) > 1
