-- uses: sided_slots
WITH plays AS (
    SELECT season, team, game_key, play_id, yards_gained, list(player_id) AS ids
    FROM sided_slots
    WHERE side = 'offense' AND player_id <> '' AND play_type IN ('pass', 'run') AND yards_gained IS NOT NULL
    GROUP BY ALL
),
rosters AS (SELECT DISTINCT season, team, unnest(ids) AS player_id FROM plays)
SELECT season, team, player_id,
       count(*) FILTER (player_id IN ids) AS n_on, count(*) FILTER (player_id NOT IN ids) AS n_off,
       avg(yards_gained) FILTER (player_id IN ids) AS yards_on,
       avg(yards_gained) FILTER (player_id NOT IN ids) AS yards_off
FROM rosters JOIN plays USING (season, team)
GROUP BY ALL
