-- uses: listed_games
SELECT * EXCLUDE (record_no, fetched_at)
FROM listed_games
WHERE response_id IS NOT NULL AND source_game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_game_id ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
