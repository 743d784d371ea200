SELECT ID, GXRLXFS, to_base64(encode(GXRLXFS)) AS phone FROM v_sjgxr
