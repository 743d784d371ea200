SELECT id, province || ',' || city || ',' || county || ',' || coalesce(town, '') || ',' || coalesce(village, '') AS place_key
FROM t_organization
