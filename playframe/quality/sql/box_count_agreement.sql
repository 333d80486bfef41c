SELECT season, defenders_in_box, n_defense_box, count(*) AS n_plays,
       count(*) / sum(count(*)) OVER (PARTITION BY season, n_defense_box) AS play_share
FROM (
    SELECT DISTINCT p.season, pid, defenders_in_box, n_defense_box
    FROM participation_raw p JOIN charting_store ON pid = source_play_id
    WHERE defenders_in_box IS NOT NULL AND n_defense_box IS NOT NULL
)
GROUP BY season, defenders_in_box, n_defense_box
