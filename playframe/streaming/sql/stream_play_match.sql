-- uses: charting_normalize
SELECT p.season, gameid, playid, pid, game_key, n_pass_rushers, source_play_id IS NOT NULL AS has_charting
FROM participation_raw p LEFT JOIN charting_normalize ON pid = source_play_id
