-- Each address with every postal polygon whose rings enclose it oddly often, unless it lies on a
-- stretch that they trace oddly often.
WITH rings AS (
    SELECT gid, unnest(flatten(list_transform(geom.polygons, lambda part: part.rings))) AS ring
    FROM postal_polygons
), steps AS (
    SELECT gid, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
), boxes AS (
    SELECT gid, min(a.x) AS xmin, max(a.x) AS xmax, min(a.y) AS ymin, max(a.y) AS ymax
    FROM steps GROUP BY gid
), seen_from_address AS (
    SELECT p.gid AS address_gid, s.gid AS polygon_gid,
           s.a.x - p.geom.x AS x1, s.a.y - p.geom.y AS y1,
           s.b.x - p.geom.x AS x2, s.b.y - p.geom.y AS y2
    FROM address_points p
    JOIN boxes ON p.geom.x BETWEEN xmin AND xmax AND p.geom.y BETWEEN ymin AND ymax
    JOIN steps s ON s.gid = boxes.gid
), enclosed AS (
    SELECT address_gid, polygon_gid FROM seen_from_address
    WHERE (y1 > 0) <> (y2 > 0) AND (x1 * y2 - x2 * y1) * (y2 - y1) > 0
    GROUP BY ALL HAVING count(*) % 2 = 1
), spokes AS (
    SELECT address_gid, polygon_gid, unnest([x1, x2]) AS dx, unnest([y1, y2]) AS dy
    FROM seen_from_address WHERE x1 * y2 = x2 * y1 AND x1 * x2 + y1 * y2 <= 0
), on_outline AS (
    SELECT address_gid, polygon_gid FROM spokes WHERE dx <> 0 OR dy <> 0
    GROUP BY address_gid, polygon_gid, sign(dy), dx / (abs(dx) + abs(dy)) HAVING count(*) % 2 = 1
)
SELECT address_gid, polygon_gid, cp, count(*) OVER (PARTITION BY address_gid) AS n_polygons
FROM (FROM enclosed EXCEPT FROM on_outline) JOIN postal_polygons ON gid = polygon_gid
