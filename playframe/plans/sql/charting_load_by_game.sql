-- uses: charting_normalize
SELECT * FROM charting_normalize WHERE source_game_id IN (SELECT source_game_id FROM published_game_ids)
