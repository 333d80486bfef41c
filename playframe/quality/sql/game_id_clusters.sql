-- uses: schedule_normalize
WITH RECURSIVE pairs AS (
    FROM (
        SELECT source_game_id AS id, game_key FROM schedule_normalize
        UNION SELECT source_game_id, game_key FROM charting_store
        UNION SELECT source_game_id, game_key FROM published_game_ids
        UNION SELECT gid, game_id FROM charting_raw
    )
    WHERE id IS NOT NULL AND game_key <> ''
),
reached(source_game_id, id) AS (
    SELECT id, id FROM pairs
    UNION
    SELECT source_game_id, b.id FROM reached JOIN pairs a USING (id) JOIN pairs b ON a.game_key = b.game_key
)
SELECT source_game_id, min(id) AS cluster_id, count(DISTINCT id) AS n_ids, count(DISTINCT game_key) AS n_keys
FROM reached JOIN pairs USING (id)
GROUP BY source_game_id
