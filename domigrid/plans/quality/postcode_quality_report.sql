-- The counts and shares of source postcodes and validation outcomes.
WITH located AS (
    SELECT address_gid AS gid, first(cp ORDER BY polygon_gid) AS validated
    FROM {points_within_polygons} GROUP BY ALL
), addresses AS (
    SELECT cp, validated, regexp_full_match(cp, '0+') AS is_zero
    FROM address_points LEFT JOIN located USING (gid)
), counts AS (
    SELECT count(*) AS n_total,
           count(*) FILTER (cp IS NULL) AS n_null,
           count(*) FILTER (is_zero) AS n_zero,
           count(*) FILTER (validated IS NULL) AS n_orphans,
           count(*) FILTER (validated IS NOT NULL AND cp IS NULL) AS n_no_original,
           count(*) FILTER (cp = validated) AS n_matches,
           count(*) FILTER (cp <> validated) AS n_conflicts,
           count(*) FILTER (is_zero AND validated IS NULL) AS n_zero_orphans,
           count(*) FILTER (is_zero AND cp <> validated) AS n_zero_conflicts,
           count(*) FILTER (NOT is_zero AND cp <> validated) AS n_real_conflicts
    FROM addresses
)
SELECT *,
       n_zero / nullif(n_total, 0) AS zero_share,
       n_orphans / nullif(n_total, 0) AS orphan_share,
       n_matches / nullif(n_total, 0) AS match_share,
       n_conflicts / nullif(n_total, 0) AS conflict_share,
       n_zero_conflicts / nullif(n_conflicts, 0) AS zero_conflict_share,
       n_real_conflicts / nullif(n_conflicts, 0) AS real_conflict_share
FROM counts
