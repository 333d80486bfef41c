-- uses: charted_plays
SELECT game_key, play_id, posteam AS team, row_number() OVER recent AS play_no,
       avg(is_motion::INT) OVER recent AS motion_rate, avg(yards_gained) OVER recent AS mean_yards
FROM charted_plays
WHERE play_type IN ('pass', 'run') AND posteam <> ''
WINDOW recent AS (PARTITION BY posteam ORDER BY game_key, play_id ROWS 199 PRECEDING)
