-- uses: play_personnel, link_rows
SELECT season, offense_personnel, defense_personnel, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY season, offense_personnel) AS answer_share,
       avg((play_type = 'pass')::INT) AS pass_rate, avg(yards_gained) AS mean_yards
FROM play_personnel JOIN link_rows USING (season, game_key, play_id)
WHERE play_type IN ('pass', 'run')
GROUP BY season, offense_personnel, defense_personnel
