SELECT source_game_id, source_play_id, coalesce(s.n_defense_box, patch) AS n_defense_box,
       s.n_defense_box IS NULL AND patch IS NOT NULL AS patched
FROM charting_store s
LEFT JOIN (
    SELECT pid, min(defenders_in_box) AS patch
    FROM participation_raw
    GROUP BY pid
    HAVING count(DISTINCT defenders_in_box) = 1
) ON pid = source_play_id
