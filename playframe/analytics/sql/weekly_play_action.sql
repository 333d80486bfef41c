-- uses: charting_normalize
SELECT season, week, count(*) AS n_plays, count(*) FILTER (n_pass_rushers > 0) AS n_dropbacks,
       avg(is_play_action::INT) AS play_action_rate,
       avg(is_play_action::INT) FILTER (n_pass_rushers > 0) AS dropback_play_action_rate
FROM charting_normalize
GROUP BY ALL
