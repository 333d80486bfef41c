-- uses: link_rows, decoded_rows
WITH passes AS (
    SELECT l.season, defteam AS team, defense_coverage_type AS label
    FROM link_rows l JOIN decoded_rows USING (raw_row)
    WHERE link_state = 'linked' AND play_type = 'pass' AND defteam <> ''
)
SELECT season, team, count(*) AS n_plays,
       count(*) FILTER (label = 'COVER_0') AS cover_0, count(*) FILTER (label = 'COVER_1') AS cover_1,
       count(*) FILTER (label = 'COVER_2') AS cover_2, count(*) FILTER (label = 'COVER_3') AS cover_3,
       count(*) FILTER (label = 'COVER_4') AS cover_4, count(*) FILTER (label = 'COVER_6') AS cover_6,
       count(*) FILTER (label = 'COVER_9') AS cover_9, count(*) FILTER (label = '2_MAN') AS two_man,
       count(*) FILTER (label = 'COMBO') AS combo, count(*) FILTER (label = 'BLOWN') AS blown,
       count(*) FILTER (label IS NULL) AS no_label
FROM passes
GROUP BY ALL
