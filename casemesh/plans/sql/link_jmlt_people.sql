WITH /*cases*/
SELECT p.ID, p.AJID, c.id AS case_id FROM v_sjgxr p LEFT JOIN cases c ON p.AJID = c.resource_id
