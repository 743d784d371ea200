WITH /*cases*/
, places AS (
  SELECT id, nullif(split_part(place_code, ',', 1), '') AS province, nullif(split_part(place_code, ',', 2), '') AS city,
    nullif(split_part(place_code, ',', 3), '') AS county
  FROM cases WHERE id IS NOT NULL
)
SELECT 0 AS level, NULL AS province, NULL AS city, NULL AS county, count(DISTINCT id) AS cases FROM places
UNION ALL SELECT 1, province, NULL, NULL, count(DISTINCT id) FROM places GROUP BY province
UNION ALL SELECT 2, province, city, NULL, count(DISTINCT id) FROM places GROUP BY province, city
UNION ALL SELECT 3, province, city, county, count(DISTINCT id) FROM places GROUP BY province, city, county
