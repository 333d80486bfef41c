-- uses: stale_games, charting_normalize
-- What a refresh fetches, and whether it keeps each play.
SELECT *, EXISTS (FROM stale_games s WHERE s.source_game_id IS NOT DISTINCT FROM c.source_game_id) AS is_kept
FROM charting_normalize c
WHERE season IN (SELECT season FROM stale_games) AND week IN (SELECT week FROM stale_games)
