-- uses: link_rows, slot_rows
-- The players of plays with a possession team, with their side and their place in the lists.
SELECT raw_row, l.season, game_key, play_id, play_type, yards_gained,
       player_id, player_name, player_position, uniform_number, team,
       CASE WHEN team = possession_team THEN 'offense' WHEN team <> possession_team THEN 'defense' END AS side,
       row_number() OVER (PARTITION BY l.season, game_key, play_id ORDER BY player_position NULLS LAST, slot) AS place
FROM link_rows l JOIN slot_rows USING (raw_row)
WHERE possession_team <> ''
