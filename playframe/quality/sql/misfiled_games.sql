-- uses: schedule_normalize
WITH listings AS (
    FROM schedule_normalize
    QUALIFY row_number() OVER (
        PARTITION BY source_game_id ORDER BY updated DESC, season DESC, week DESC, game_key DESC
    ) = 1
)
SELECT s.source_game_id, s.season, s.week, s.game_key, count(*) AS n_plays, l.game_key AS listed_key,
       CASE
           WHEN l.source_game_id IS NULL THEN 'unlisted'
           WHEN s.season <> l.season THEN 'wrong_season'
           WHEN s.week <> l.week THEN 'wrong_week'
           WHEN s.game_key <> l.game_key THEN 'wrong_game_key'
       END AS problem
FROM charting_store s LEFT JOIN listings l ON l.source_game_id = s.source_game_id
WHERE s.source_game_id IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
