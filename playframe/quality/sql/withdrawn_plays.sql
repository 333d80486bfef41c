-- uses: charting_ingest
WITH ranked AS (
    SELECT *, rank() OVER (game ORDER BY date_pulled DESC, response_id DESC) AS age,
           max(date_pulled) OVER game AS game_last_fetched
    FROM charting_ingest
    WINDOW game AS (PARTITION BY source_game_id)
)
SELECT source_game_id, source_play_id, min(date_pulled) AS first_seen, max(date_pulled) AS last_seen, game_last_fetched
FROM ranked
WHERE source_game_id IS NOT NULL AND source_play_id IS NOT NULL
GROUP BY ALL
HAVING min(age) > 1
