-- uses: schedule_normalize
WITH pairs AS (SELECT game_key, source_game_id FROM schedule_normalize WHERE season >= 2022),
new_ids AS (SELECT source_game_id FROM pairs WHERE source_game_id IS NOT NULL),
old_ids AS (SELECT source_game_id FROM published_game_ids)
SELECT row_number() OVER (ORDER BY source_game_id DESC NULLS LAST, game_key NULLS LAST) AS row_no, *,
       NOT EXISTS (FROM pairs WHERE game_key IS NULL OR source_game_id IS NULL) AS is_complete,
       (SELECT count(*) FROM (FROM new_ids EXCEPT FROM old_ids)) AS n_added,
       (SELECT count(*) FROM (FROM old_ids EXCEPT FROM new_ids)) AS n_removed
FROM pairs
