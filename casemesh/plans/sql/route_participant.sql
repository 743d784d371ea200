SELECT id AS org_id, CASE WHEN id = 221 THEN 19200 ELSE 10296 END::BIGINT AS user_id FROM t_organization
