-- Decrypting the encrypted columns gives the originals back.
SELECT AJBH, DSRZJHM AS identity_num, DSRLXDH AS phone FROM t_sjkj_rmtj_ajdsr
