-- The home country's open addresses, with the box as four plain columns.
SELECT id, geometry, bbox.xmin AS bbox_xmin, bbox.xmax AS bbox_xmax, bbox.ymin AS bbox_ymin,
       bbox.ymax AS bbox_ymax, country, postcode, street, number, unit, address_levels, postal_city,
       version, sources, theme, type
FROM open_addresses
WHERE theme = 'addresses' AND type = 'address' AND country = 'MX'
