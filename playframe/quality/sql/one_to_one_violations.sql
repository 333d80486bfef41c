-- uses: link_rows
SELECT season, game_key, play_id, n_link_rows, n_log_rows,
       count(DISTINCT pid) AS n_source_plays, count(*) FILTER (key_filled) AS n_key_filled
FROM link_rows
WHERE link_state = 'ambiguous'
GROUP BY ALL
