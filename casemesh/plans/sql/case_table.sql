WITH /*cases*/
SELECT * FROM cases
