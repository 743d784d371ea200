WITH /*cases*/
, steps AS (
  SELECT LSH, CZMC, try_strptime(CASE WHEN SPSJ LIKE '%60' THEN left(SPSJ, 12) || '59' ELSE SPSJ END, '%Y%m%d%H%M%S') AS t
  FROM v_spjg WHERE regexp_full_match(SPSJ, '[0-9]{14}')
), first_seen AS (SELECT resource_id, id, min(update_time) AS t FROM jm_all WHERE resource_id IS NOT NULL GROUP BY ALL)
SELECT NULL::BIGINT AS id, s.t AS create_time, s.t AS update_time, f.id AS case_id, s.CZMC AS log_description
FROM steps s JOIN first_seen f ON s.LSH = f.resource_id AND f.t <= s.t + INTERVAL 30 DAY
