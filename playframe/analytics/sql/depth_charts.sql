-- uses: player_slots
SELECT season, team, player_position, (row_number() OVER (unit ORDER BY count(*) DESC, player_id))::INT AS place,
       player_id, count(*) AS n_slots, count(*) / sum(count(*)) OVER unit AS slot_share
FROM player_slots
WHERE player_id <> '' AND player_position <> '' AND team <> ''
GROUP BY season, team, player_position, player_id
WINDOW unit AS (PARTITION BY season, team, player_position)
QUALIFY place <= 3
