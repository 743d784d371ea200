WITH p AS (SELECT 'cf' AS feed, MZ FROM t_sjkj_rmtj_ajdsr UNION ALL SELECT 'jmlt', MZ FROM v_sjgxr)
SELECT feed, MZ, count(*) AS rows FROM p
WHERE MZ IS NULL OR MZ NOT IN (SELECT DM FROM v_zd WHERE LXJP = 'MZ' AND DM IS NOT NULL)
GROUP BY feed, MZ
