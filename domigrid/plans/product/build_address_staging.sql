-- The staging columns of every address, with their text untouched.
SELECT gid, concat_ws(' ', tipovial, nomvial) AS via, numext AS hnum, nomasen AS nsvia,
       cp AS postcode_original, geom.x AS x, geom.y AS y
FROM address_points
