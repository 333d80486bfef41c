-- uses: player_slots
WITH games AS (
    SELECT player_id, season, gameid, team
    FROM player_slots
    WHERE gameid IS NOT NULL AND player_id <> '' AND team <> ''
    GROUP BY player_id, season, gameid, team
    QUALIFY row_number() OVER (PARTITION BY player_id, season, gameid ORDER BY count(*) DESC, team) = 1
),
marked AS (
    SELECT *, team IS DISTINCT FROM lag(team) OVER (PARTITION BY player_id ORDER BY season, gameid) AS starts FROM games
),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY player_id ORDER BY season, gameid))::INT AS stint_no
    FROM marked
)
SELECT player_id, stint_no, team,
       min(season) AS first_season, first(gameid ORDER BY season, gameid) AS first_gameid,
       max(season) AS last_season, last(gameid ORDER BY season, gameid) AS last_gameid, count(*) AS n_games
FROM numbered
GROUP BY ALL
