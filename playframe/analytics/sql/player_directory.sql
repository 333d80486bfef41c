-- uses: player_slots
WITH slots AS (
    SELECT *, count(*) OVER (PARTITION BY player_id, player_name) AS name_votes,
           count(*) OVER (PARTITION BY player_id, player_position) AS position_votes,
           count(*) OVER (PARTITION BY player_id, uniform_number) AS number_votes
    FROM player_slots
    WHERE player_id <> ''
)
SELECT player_id,
       first(s.player_name ORDER BY name_votes DESC, s.player_name) FILTER (s.player_name <> '') AS player_name,
       first(s.player_position ORDER BY position_votes DESC, s.player_position) FILTER (s.player_position <> '')
           AS player_position,
       first(s.uniform_number ORDER BY number_votes DESC, s.uniform_number) FILTER (s.uniform_number IS NOT NULL)
           AS uniform_number,
       count(*) AS n_slots,
       count(DISTINCT nullif(s.player_name, '')) AS n_names, count(DISTINCT nullif(team, '')) AS n_teams,
       min(season) AS first_season, max(season) AS last_season
FROM slots s
GROUP BY player_id
