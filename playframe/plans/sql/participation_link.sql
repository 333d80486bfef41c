-- uses: link_rows
SELECT season, gameid, pid, play_id, game_key, key_filled, n_pass_rushers AS number_of_pass_rushers,
       link_state, old_game_id, possession_team
FROM link_rows
