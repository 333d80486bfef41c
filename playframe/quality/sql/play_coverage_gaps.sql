WITH plays AS (
    SELECT DISTINCT game_id AS game_key, play_id,
           EXISTS (FROM charting_store s WHERE s.game_key = l.game_id AND s.play_id = l.play_id) AS charted
    FROM play_by_play l
    WHERE play_type IN ('pass', 'run') AND game_id IS NOT NULL AND play_id IS NOT NULL
),
placed AS (
    SELECT *, count(*) FILTER (charted) OVER (PARTITION BY game_key ORDER BY play_id) AS n_charted_before,
           count(*) OVER (PARTITION BY game_key) AS n_in_game
    FROM plays
)
SELECT game_key, min(play_id) AS first_play_id, max(play_id) AS last_play_id, count(*) AS n_plays,
       count(*) = n_in_game AS whole_game
FROM placed
WHERE NOT charted
GROUP BY game_key, n_charted_before, n_in_game
