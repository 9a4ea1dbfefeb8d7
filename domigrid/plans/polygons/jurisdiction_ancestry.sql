-- Each unit's chain of parents, followed until it ends or repeats.
WITH RECURSIVE steps (start_id, osm_id, parent_id, isolabel_ext, name, chain) AS (
    SELECT osm_id, osm_id, parent_id, isolabel_ext, name, [osm_id] FROM jurisdictions
    UNION ALL
    SELECT start_id, up.osm_id, up.parent_id, up.isolabel_ext, up.name, list_append(chain, up.osm_id)
    FROM steps JOIN jurisdictions up ON up.osm_id = steps.parent_id
    WHERE NOT list_contains(chain, up.osm_id)
), ends AS (
    FROM steps QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY len(chain) DESC) = 1
), first_states AS (
    FROM steps WHERE length(isolabel_ext) = 6
    QUALIFY row_number() OVER (PARTITION BY start_id ORDER BY len(chain)) = 1
), below AS (
    SELECT osm_id AS start_id, count(*) - 1 AS n_descendants FROM steps GROUP BY osm_id
)
SELECT start_id AS osm_id,
       CASE WHEN ends.parent_id IS NULL THEN 'rooted'
            WHEN list_contains(ends.chain, ends.parent_id) THEN 'circular'
            ELSE 'dangling' END AS status,
       len(ends.chain) - 1 AS n_ancestors,
       CASE WHEN ends.parent_id IS NULL THEN ends.osm_id END AS root_id,
       first_states.osm_id AS state_id, first_states.name AS state_name, n_descendants
FROM ends JOIN below USING (start_id) LEFT JOIN first_states USING (start_id)
