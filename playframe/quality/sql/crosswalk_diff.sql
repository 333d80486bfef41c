-- uses: schedule_normalize
WITH new_pairs AS (
    SELECT source_game_id, game_key
    FROM schedule_normalize
    WHERE season >= 2022 AND source_game_id IS NOT NULL AND game_key IS NOT NULL
),
old_pairs AS (SELECT source_game_id, game_key FROM published_game_ids)
SELECT *, if(source_game_id IN (SELECT source_game_id FROM old_pairs), 'new_key', 'added') AS change_kind
FROM (FROM new_pairs EXCEPT FROM old_pairs)
UNION ALL
SELECT *, if(source_game_id IN (SELECT source_game_id FROM new_pairs), 'old_key', 'removed')
FROM (FROM old_pairs EXCEPT FROM new_pairs)
