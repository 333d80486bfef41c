-- The plays that the official log lists exactly once.
SELECT * RENAME (game_id AS game_key)
FROM play_by_play
WHERE game_id IS NOT NULL AND play_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY game_id, play_id) = 1
