WITH /*cases*/
SELECT case_source, date_trunc('month', create_time)::DATE AS month, status, count(DISTINCT id) AS cases
FROM cases GROUP BY 1, 2, 3
