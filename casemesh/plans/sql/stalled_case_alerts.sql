WITH /*cases*/
, versions AS (
  SELECT resource_id AS case_key, update_time AS t, status FROM jm_all WHERE resource_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY resource_id, update_time
    ORDER BY create_time DESC NULLS LAST, case_num DESC NULLS LAST, case_description DESC NULLS LAST,
      case_type DESC NULLS LAST, place_code DESC NULLS LAST, place_detail DESC NULLS LAST, occurrence_time DESC NULLS LAST,
      status DESC NULLS LAST) = 1
), steps AS (
  SELECT LSH AS case_key, try_strptime(CASE WHEN SPSJ LIKE '%60' THEN left(SPSJ, 12) || '59' ELSE SPSJ END, '%Y%m%d%H%M%S') AS t
  FROM v_spjg WHERE LSH IS NOT NULL AND regexp_full_match(SPSJ, '[0-9]{14}')
), events AS (
  SELECT case_key, t FROM versions UNION SELECT case_key, t FROM steps WHERE t IS NOT NULL
), spaced AS (
  SELECT *, lead(t) OVER (PARTITION BY case_key ORDER BY t) AS following, max(t) OVER () AS latest FROM events
)
SELECT s.case_key, s.t AS silent_since, v.status
FROM spaced s ASOF LEFT JOIN versions v ON s.case_key = v.case_key AND s.t >= v.t
WHERE (following IS NULL OR following > s.t + INTERVAL 30 DAY) AND latest > s.t + INTERVAL 32 DAY AND v.status IS DISTINCT FROM 3
