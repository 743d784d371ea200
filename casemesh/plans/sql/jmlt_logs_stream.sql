-- Every approval step with a readable time, once per matching case of the whole case table.
WITH /*cases*/
SELECT NULL::BIGINT AS id, s.t AS create_time, s.t AS update_time, c.id AS case_id, s.CZMC AS log_description
FROM jm_steps s JOIN cases c ON s.LSH = c.resource_id
WHERE s.t IS NOT NULL
