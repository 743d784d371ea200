-- Decoding the encoded phones gives the phones back.
SELECT ID, GXRLXFS AS phone FROM v_sjgxr
