-- uses: charting_normalize, data_dictionary
WITH sides AS (
    SELECT DISTINCT 'old' AS side, * EXCLUDE (date_pulled) FROM charting_store
    UNION ALL
    SELECT DISTINCT 'new' AS side, * EXCLUDE (date_pulled) FROM charting_normalize
),
one_sided_rows AS (SELECT * EXCLUDE (side) FROM sides GROUP BY ALL HAVING count(*) = 1),
one_sided_values AS (
    SELECT DISTINCT source_play_id::BIGINT AS source_play_id, field_name
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (side, source_play_id))))
    GROUP BY source_play_id, field_name, value
    HAVING count(DISTINCT side) = 1
),
changes AS (
    SELECT source_play_id, string_agg(field_name, ',' ORDER BY field_order) AS fields
    FROM one_sided_values JOIN data_dictionary USING (field_name)
    GROUP BY ALL
),
plays AS (
    SELECT source_play_id, (count(*) FILTER (side = 'old'))::INT AS n_old,
           (count(*) FILTER (side = 'new'))::INT AS n_new
    FROM sides
    WHERE source_play_id IN (SELECT source_play_id FROM one_sided_rows)
    GROUP BY ALL
)
SELECT source_play_id,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
       n_old, n_new, CASE WHEN change_kind = 'changed' THEN coalesce(fields, '') END AS changed_fields
FROM plays LEFT JOIN changes USING (source_play_id)
