-- uses: charted_plays
SELECT season, defteam AS team, least(n_blitzers, 2) AS blitzers, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY season, defteam) AS play_share,
       avg(yards_gained) AS mean_yards, avg(is_interception_worthy::INT) AS interception_worthy_rate,
       avg(is_throw_away::INT) AS throw_away_rate, avg(is_qb_out_of_pocket::INT) AS out_of_pocket_rate
FROM charted_plays
WHERE play_type = 'pass' AND n_blitzers >= 0 AND defteam <> ''
GROUP BY season, defteam, blitzers
