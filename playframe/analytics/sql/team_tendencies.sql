-- uses: charted_plays
SELECT season, posteam AS team, count(*) AS n_plays, avg((play_type = 'pass')::INT) AS pass_rate,
       avg((qb_location = 'S')::INT) AS shotgun_rate, avg(is_motion::INT) AS motion_rate,
       avg(is_play_action::INT) AS play_action_rate, avg(is_no_huddle::INT) AS no_huddle_rate,
       avg(is_rpo::INT) AS rpo_rate, avg(is_screen_pass::INT) AS screen_rate, avg(yards_gained) AS mean_yards
FROM charted_plays
WHERE play_type IN ('pass', 'run') AND posteam <> ''
GROUP BY ALL
