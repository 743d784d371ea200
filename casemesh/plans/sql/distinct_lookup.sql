SELECT DISTINCT name, code, tag_code FROM t_manage_jmlt_jf_code
