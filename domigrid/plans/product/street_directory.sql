-- The folded streets of each best known postcode, with their odd and even number ranges.
WITH located AS (
    SELECT address_gid AS gid, first(cp ORDER BY polygon_gid) AS validated
    FROM {points_within_polygons} GROUP BY ALL
), filed AS (
    SELECT coalesce(validated, cp) AS postcode,
           trim(regexp_replace(upper(strip_accents(concat_ws(' ', tipovial, nomvial))),
                               '[[:space:]]+', ' ', 'g'), ' ') AS street,
           try_cast(regexp_extract(numext, '^[[:space:]]*0*([1-9][0-9]{0,5})([^0-9]|$)', 1)
                    AS INTEGER) AS house
    FROM address_points LEFT JOIN located USING (gid)
)
SELECT postcode, street, count(*) AS n_addresses, count(*) - count(house) AS n_unnumbered,
       min(house) FILTER (house % 2 = 1) AS odd_from, max(house) FILTER (house % 2 = 1) AS odd_to,
       min(house) FILTER (house % 2 = 0) AS even_from, max(house) FILTER (house % 2 = 0) AS even_to
FROM filed
WHERE trim(postcode, '0') <> '' AND street <> ''
GROUP BY postcode, street
