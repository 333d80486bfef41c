-- uses: player_slots
SELECT season, gameid, playid, team, list_sort(list(DISTINCT player_id)) AS ids
FROM player_slots
WHERE gameid IS NOT NULL AND playid IS NOT NULL AND player_id <> '' AND team <> ''
GROUP BY ALL
