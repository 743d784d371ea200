WITH d AS (
  SELECT * FROM xf_sheet_rows
  WHERE row_num <> 0 AND NOT list_bool_and(list_transform(cells, lambda x: x IS NULL OR x = ''))
    AND cells[4] IS NOT NULL AND cells[4] <> ''
), latest AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY cells[4] ORDER BY file DESC, sheet DESC, row_num DESC) = 1
)
SELECT date_trunc('month', CASE WHEN regexp_full_match(cells[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(cells[2], '%Y-%m-%d') END)::DATE AS month,
  cells[13] AS petition_type, count(*) AS petitions
FROM latest GROUP BY 1, 2
