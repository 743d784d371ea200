WITH tags AS (SELECT DISTINCT name, code, tag_code FROM t_manage_jmlt_jf_code)
SELECT s.ID, s.AJXL, tags.tag_code, coalesce(tags.tag_code, s.AJXL) AS case_type
FROM v_sjxx s LEFT JOIN tags ON s.AJXL = tags.code
