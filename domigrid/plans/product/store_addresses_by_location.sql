-- The addresses in the box around each municipality's vertices.
WITH vertices AS (
    SELECT gid, unnest(flatten(flatten(list_transform(geom.polygons, lambda p: p.rings)))) AS v
    FROM municipalities
), windows AS (
    SELECT gid, min(v.x) AS xmin, max(v.x) AS xmax, min(v.y) AS ymin, max(v.y) AS ymax
    FROM vertices GROUP BY gid
)
SELECT w.gid AS municipality_gid, count(p.gid) AS n_addresses,
       min(p.gid) AS min_gid, max(p.gid) AS max_gid
FROM windows w
LEFT JOIN address_points p ON p.geom.x BETWEEN xmin AND xmax AND p.geom.y BETWEEN ymin AND ymax
GROUP BY w.gid
