-- Every log row of 2022 replaced by the committee-feed records of 2022.
WITH /*cases*/
SELECT * FROM loaded_logs
WHERE create_time IS NULL OR NOT (create_time >= TIMESTAMP '2022-01-01 00:00:00' AND create_time < TIMESTAMP '2023-01-01 00:00:00')
UNION ALL
SELECT NULL::BIGINT, r.t, r.t, c.id, r.log_description FROM cf_recs r JOIN cases c ON r.AJBH = c.case_num
WHERE r.t >= TIMESTAMP '2022-01-01 00:00:00' AND r.t < TIMESTAMP '2023-01-01 00:00:00'
