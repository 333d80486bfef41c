-- uses: sole_log_rows
WITH plays AS (
    SELECT *, posteam IS DISTINCT FROM lag(posteam) OVER (PARTITION BY game_key ORDER BY play_id) AS starts,
           EXISTS (FROM charting_store s WHERE s.game_key = l.game_key AND s.play_id = l.play_id AND is_no_huddle)
               AS no_huddle
    FROM sole_log_rows l
    WHERE posteam <> ''
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY game_key ORDER BY play_id))::INT AS drive_no FROM plays
)
SELECT game_key, drive_no, posteam AS team, min(play_id) AS first_play_id, max(play_id) AS last_play_id,
       count(*) AS n_plays, coalesce(sum(yards_gained), 0)::BIGINT AS yards,
       coalesce(sum(points), 0)::BIGINT AS points, count(*) FILTER (no_huddle) AS n_no_huddle
FROM numbered
GROUP BY ALL
