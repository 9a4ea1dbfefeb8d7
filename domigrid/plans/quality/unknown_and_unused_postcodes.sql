-- Every postcode that an address claims or a polygon has.
WITH claims AS (
    SELECT cp, count(*) AS n FROM address_points WHERE cp IS NOT NULL GROUP BY cp
), areas AS (
    SELECT cp, count(*) AS n FROM postal_polygons WHERE cp IS NOT NULL GROUP BY cp
)
SELECT cp, coalesce(claims.n, 0) AS n_claims, coalesce(areas.n, 0) AS n_polygons,
       CASE WHEN regexp_full_match(cp, '0+') THEN 'zero' WHEN areas.n IS NULL THEN 'unknown'
            WHEN claims.n IS NULL THEN 'unused' ELSE 'used' END AS status,
       regexp_full_match(cp, '[0-9]{5}|[0-9]{7}') AND trim(cp, '0') <> '' AS well_formed
FROM claims FULL JOIN areas USING (cp)
