WITH gaps AS (
    SELECT game_key, source_play_id
    FROM charting_store
    WHERE game_key IS NOT NULL AND source_play_id IS NOT NULL
    GROUP BY ALL
    HAVING count(play_id) = 0
),
bounded AS (
    SELECT game_key, g.source_play_id,
           max(play_id) FILTER (s.source_play_id < g.source_play_id) AS lower_play_id,
           min(play_id) FILTER (s.source_play_id > g.source_play_id) AS upper_play_id
    FROM gaps g JOIN charting_store s USING (game_key)
    GROUP BY ALL
)
SELECT b.*, count(DISTINCT l.play_id) AS n_candidates,
       if(count(DISTINCT l.play_id) = 1, min(l.play_id), NULL) AS play_id
FROM bounded b
LEFT JOIN (FROM play_by_play WHERE play_type IS NOT NULL) l
    ON game_id = game_key AND coalesce(l.play_id > lower_play_id, true) AND coalesce(l.play_id < upper_play_id, true)
GROUP BY ALL
