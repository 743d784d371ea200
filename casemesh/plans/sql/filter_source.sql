WITH /*cases*/
SELECT * FROM cases WHERE case_source = 2
