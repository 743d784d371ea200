SELECT file, sheet, row_num, cells[4] AS petition_num, cells[8] AS address, cells[10] AS status_text,
  cells[13] AS petition_type, cells[15] AS registrar, cells[19] AS request_text
FROM xf_sheet_rows
WHERE row_num <> 0 AND NOT list_bool_and(list_transform(cells, lambda x: x IS NULL OR x = ''))
