SELECT o.id, t.twh FROM t_twh_code t
JOIN t_organization o ON t.place_code = o.province || ',' || o.city || ',' || o.county || ',' || coalesce(o.town, '') || ',' || coalesce(o.village, '')
