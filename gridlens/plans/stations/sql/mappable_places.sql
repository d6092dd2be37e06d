-- The places that have a valid position.
SELECT * FROM places WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
