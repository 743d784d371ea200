SELECT p.ID, p.MZ, z.DM, z.MC FROM v_sjgxr p JOIN v_zd z ON z.LXJP = 'MZ' AND p.MZ = z.DM
