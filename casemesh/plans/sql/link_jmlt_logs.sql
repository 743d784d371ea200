WITH /*cases*/
SELECT s.UUID, s.LSH, s.SPSJ, c.id AS case_id FROM v_spjg s JOIN cases c ON s.LSH = c.resource_id
