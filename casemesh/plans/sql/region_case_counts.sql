WITH /*cases*/
SELECT coalesce(split_part(place_code, ',', 3), '') AS county, year(create_time)::INTEGER AS year,
  count(DISTINCT case_num) AS cases, count(DISTINCT CASE WHEN status = 3 THEN case_num END) AS succeeded
FROM cf GROUP BY 1, 2
