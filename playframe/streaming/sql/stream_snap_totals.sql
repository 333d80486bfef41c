-- uses: player_slots
SELECT season, player_id, count(DISTINCT (gameid, playid)) AS n_snaps, count(DISTINCT gameid) AS n_games
FROM player_slots
WHERE gameid IS NOT NULL AND playid IS NOT NULL AND player_id <> ''
GROUP BY ALL
