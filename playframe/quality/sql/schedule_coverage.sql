WITH games AS (
    SELECT DISTINCT seas AS season, wk AS week, gid,
           gid IN (SELECT gid FROM charting_raw) AS charted,
           gid IN (SELECT source_game_id FROM charting_store) AS in_store,
           gid IN (SELECT gameid FROM participation_raw) AS with_players
    FROM schedule_raw
    WHERE gid IS NOT NULL
)
SELECT season, week, count(*) AS n_games,
       count(*) FILTER (charted) AS n_charted,
       count(*) FILTER (in_store) AS n_stored,
       count(*) FILTER (with_players) AS n_with_players,
       count(*) FILTER (charted AND in_store AND with_players) AS n_everywhere
FROM games
GROUP BY ALL
