-- Which real-looking postcodes validation corrects to which others.
WITH located AS (
    SELECT address_gid AS gid, first(cp ORDER BY polygon_gid) AS validated
    FROM {points_within_polygons} GROUP BY ALL
), claims AS (
    SELECT cp, count(*) AS n_claims FROM address_points GROUP BY cp
), corrections AS (
    SELECT cp, validated, count(*) AS n_addresses
    FROM address_points JOIN located USING (gid)
    WHERE cp <> validated AND NOT regexp_full_match(cp, '0+')
    GROUP BY cp, validated
)
SELECT cp AS postcode_original, validated AS postcode_validado, n_addresses,
       n_addresses / n_claims AS share,
       CAST(row_number() OVER (PARTITION BY cp ORDER BY n_addresses DESC, validated) AS INTEGER)
           AS pair_rank,
       ltrim(regexp_replace(cp, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '0')
           = ltrim(regexp_replace(validated, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '0')
           AS format_only
FROM corrections JOIN claims USING (cp)
