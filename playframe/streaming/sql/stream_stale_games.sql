-- uses: listed_games, charting_ingest
SELECT *, last_pulled IS NULL OR last_pulled < updated AS is_stale
FROM (SELECT source_game_id, max(updated) AS updated FROM listed_games WHERE response_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT source_game_id, max(date_pulled) AS last_pulled FROM charting_ingest GROUP BY ALL)
    USING (source_game_id)
WHERE source_game_id <> 6134 AND updated IS NOT NULL
