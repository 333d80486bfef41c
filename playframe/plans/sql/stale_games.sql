-- uses: schedule_normalize
SELECT source_game_id, updated, season, week, date_pulled
FROM (SELECT * FROM schedule_normalize WHERE updated IS NOT NULL AND source_game_id <> 6134)
FULL JOIN (SELECT DISTINCT source_game_id, date_pulled FROM charting_store) USING (source_game_id)
WHERE date_pulled IS NULL OR date_pulled < updated
