-- Upserting an older window's versions leaves the newest stored versions in place.
WITH /*cases*/
SELECT * FROM cases
