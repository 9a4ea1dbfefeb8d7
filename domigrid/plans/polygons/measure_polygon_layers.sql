-- The area, perimeter and size of every postal and official shape, as stored.
WITH shapes AS (
    SELECT 'postal_polygons' AS layer, gid, geom FROM postal_polygons
    UNION ALL SELECT 'states', gid, geom FROM states
    UNION ALL SELECT 'municipalities', gid, geom FROM municipalities
), parts AS (
    SELECT layer, gid, unnest(geom.polygons) AS part, generate_subscripts(geom.polygons, 1) AS part_no
    FROM shapes
), rings AS (
    SELECT layer, gid, part_no, unnest(part.rings) AS ring, generate_subscripts(part.rings, 1) AS ring_no
    FROM parts
), steps AS (
    SELECT layer, gid, part_no, ring_no, ring[1] AS o, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM rings
), measured AS (
    SELECT layer, gid, ring_no, count(*) + 1 AS n_vertices,
           abs(sum((a.x - o.x) * (b.y - o.y) - (b.x - o.x) * (a.y - o.y))) / 2 AS area,
           sum(sqrt(pow(b.x - a.x, 2) + pow(b.y - a.y, 2))) AS perimeter
    FROM steps GROUP BY layer, gid, part_no, ring_no
), totals AS (
    SELECT layer, gid,
           coalesce(sum(CASE WHEN ring_no = 1 THEN area ELSE -area END), 0) AS area_m2,
           coalesce(sum(perimeter), 0) AS perimeter_m,
           CAST(count(*) FILTER (ring_no = 1) AS INTEGER) AS n_parts,
           CAST(count(*) FILTER (ring_no > 1) AS INTEGER) AS n_holes,
           CAST(coalesce(sum(n_vertices), 0) AS INTEGER) AS n_vertices
    FROM shapes LEFT JOIN measured USING (layer, gid) WHERE geom IS NOT NULL GROUP BY layer, gid
)
SELECT layer, gid, area_m2, perimeter_m, n_parts, n_holes, n_vertices
FROM shapes LEFT JOIN totals USING (layer, gid)
