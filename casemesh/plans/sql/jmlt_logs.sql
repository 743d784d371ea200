WITH /*cases*/
, steps AS (
  SELECT LSH, CZMC, CASE WHEN regexp_full_match(SPSJ, '[0-9]{14}') THEN try_strptime(CASE WHEN suffix(SPSJ, '60') THEN substr(SPSJ, 1, 12) || '59' ELSE SPSJ END, '%Y%m%d%H%M%S') END AS t
  FROM v_spjg
)
SELECT NULL::BIGINT AS id, s.t AS create_time, s.t AS update_time, c.id AS case_id, s.CZMC AS log_description
FROM steps s JOIN cases c ON s.LSH = c.resource_id
WHERE s.t IS NOT NULL
