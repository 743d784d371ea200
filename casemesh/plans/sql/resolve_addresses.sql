WITH /*cases*/
SELECT address, place_code FROM resolved
