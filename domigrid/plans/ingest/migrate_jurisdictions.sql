-- The register rows whose own label is the home country's.
SELECT 'jurisdictions' AS source_table, osm_id, isolabel_ext, parent_id, name,
       CAST(NULL AS INTEGER) AS n_vertices
FROM jurisdictions WHERE starts_with(isolabel_ext, 'MX')
UNION ALL
SELECT 'jurisdiction_shapes', osm_id, isolabel_ext, NULL, NULL,
       CAST(len(flatten(flatten(list_transform(geom.polygons, lambda part: part.rings)))) AS INTEGER)
FROM jurisdiction_shapes WHERE starts_with(isolabel_ext, 'MX')
