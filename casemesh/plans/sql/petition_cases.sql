WITH /*cases*/
SELECT * FROM xf
