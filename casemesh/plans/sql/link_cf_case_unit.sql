WITH /*cases*/
SELECT c.id AS case_id, a.AJBH, a.SLDW FROM cf c JOIN cf_win a ON a.AJBH = c.case_num
