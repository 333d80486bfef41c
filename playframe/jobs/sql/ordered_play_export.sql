SELECT row_number() OVER (
           ORDER BY source_game_id DESC NULLS LAST, play_id NULLS LAST, source_play_id NULLS LAST, game_key NULLS LAST
       ) AS row_no,
       source_game_id, play_id, source_play_id, game_key
FROM charting_store
