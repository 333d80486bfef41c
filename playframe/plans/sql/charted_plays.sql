-- uses: sole_log_rows
SELECT *
FROM sole_log_rows
JOIN (
    SELECT * EXCLUDE (season, week) FROM charting_store QUALIFY count(*) OVER (PARTITION BY game_key, play_id) = 1
) USING (game_key, play_id)
