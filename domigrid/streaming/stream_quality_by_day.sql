-- The validation outcomes of each UTC day, once every address has arrived.
WITH located AS (
    SELECT address_gid AS gid, first(cp ORDER BY polygon_gid) AS validated
    FROM {points_within_polygons} GROUP BY ALL
)
SELECT CAST(make_timestamp(epoch_us(surveyed_at)) AS DATE) AS survey_day,
       count(*) AS n_total,
       count(*) FILTER (validated IS NULL) AS n_orphans,
       count(*) FILTER (validated IS NOT NULL AND cp IS NULL) AS n_no_original,
       count(*) FILTER (cp = validated) AS n_matches,
       count(*) FILTER (cp <> validated) AS n_conflicts
FROM address_points LEFT JOIN located USING (gid)
GROUP BY survey_day
