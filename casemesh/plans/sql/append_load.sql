-- The loaded log table plus every approval step of 2022 linked to its cases, repeats kept.
WITH /*cases*/
SELECT * FROM loaded_logs
UNION ALL
SELECT NULL::BIGINT, s.t, s.t, c.id, s.CZMC FROM jm_steps s JOIN cases c ON s.LSH = c.resource_id
WHERE s.t >= TIMESTAMP '2022-01-01 00:00:00' AND s.t < TIMESTAMP '2023-01-01 00:00:00'
