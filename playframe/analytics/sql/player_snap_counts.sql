-- uses: sided_slots, link_rows
WITH players AS (
    SELECT season, team, player_id, count(DISTINCT game_key) AS n_games,
           count(DISTINCT (game_key, play_id)) FILTER (side = 'offense') AS offense_snaps,
           count(DISTINCT (game_key, play_id)) FILTER (side = 'defense') AS defense_snaps
    FROM sided_slots
    WHERE team <> '' AND player_id <> ''
    GROUP BY ALL
),
teams AS (SELECT season, possession_team AS team, count(*) AS n_plays FROM link_rows GROUP BY ALL)
SELECT players.*, offense_snaps / n_plays AS offense_share
FROM players LEFT JOIN teams USING (season, team)
