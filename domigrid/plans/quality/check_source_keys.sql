-- Null and repeated values of the key columns, and links to units that do not exist.
WITH key_values (checked_column, key_value) AS (
    SELECT 'address_points.gid', CAST(gid AS VARCHAR) FROM address_points
    UNION ALL SELECT 'postal_polygons.gid', CAST(gid AS VARCHAR) FROM postal_polygons
    UNION ALL SELECT 'postal_polygons.cp', cp FROM postal_polygons
    UNION ALL SELECT 'jurisdictions.osm_id', CAST(osm_id AS VARCHAR) FROM jurisdictions
    UNION ALL SELECT 'jurisdictions.isolabel_ext', isolabel_ext FROM jurisdictions
    UNION ALL SELECT 'open_addresses.id', id FROM open_addresses
), links (checked_column, unit) AS (
    SELECT 'jurisdictions.parent_id', parent_id FROM jurisdictions
    UNION ALL SELECT 'jurisdiction_shapes.osm_id', osm_id FROM jurisdiction_shapes
)
SELECT checked_column, CASE WHEN k.key_value IS NULL THEN 'null' ELSE 'repeated' END AS problem,
       coalesce(k.key_value, '') AS key_value, count(*) AS n_rows
FROM key_values k GROUP BY checked_column, k.key_value HAVING k.key_value IS NULL OR count(*) > 1
UNION ALL
SELECT checked_column, 'dangling', CAST(unit AS VARCHAR), count(*)
FROM links WHERE unit NOT IN (SELECT osm_id FROM jurisdictions) AND unit IS NOT NULL
GROUP BY checked_column, unit
