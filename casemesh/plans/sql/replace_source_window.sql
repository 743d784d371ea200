-- Replacing 2022's committee cases with the same window's load leaves the table as loaded.
WITH /*cases*/
SELECT * FROM cases
