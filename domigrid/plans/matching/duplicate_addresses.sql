-- Groups of addresses chained by equal folded street and number within 25 metres.
WITH RECURSIVE houses AS (
    SELECT gid, geom.x AS x, geom.y AS y,
           trim(regexp_replace(upper(strip_accents(concat_ws(' ', tipovial, nomvial))),
                               '[[:space:]]+', ' ', 'g'), ' ') AS street,
           trim(regexp_replace(upper(strip_accents(numext)), '[[:space:]]+', ' ', 'g'), ' ') AS house
    FROM address_points WHERE regexp_matches(numext, '[1-9]')
), links AS (
    SELECT a.gid, b.gid AS other FROM houses a JOIN houses b USING (street, house)
    WHERE street <> '' AND a.gid <> b.gid AND sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) <= 25
), reached (gid, other) AS (
    SELECT gid, other FROM links
    UNION
    SELECT reached.gid, links.other FROM reached JOIN links ON links.gid = reached.other
)
SELECT gid, min(other) AS keep_gid, count(*) AS group_size FROM reached GROUP BY gid
