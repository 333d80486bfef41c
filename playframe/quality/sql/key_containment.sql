WITH ids(id_kind, name, id) AS (
    SELECT 'game', 'schedule_raw', gid FROM schedule_raw
    UNION SELECT 'game', 'charting_raw', gid FROM charting_raw
    UNION SELECT 'game', 'charting_store', source_game_id FROM charting_store
    UNION SELECT 'game', 'participation_raw', gameid FROM participation_raw
    UNION SELECT 'game', 'published_game_ids', source_game_id FROM published_game_ids
    UNION SELECT 'play', 'charting_raw', pid FROM charting_raw
    UNION SELECT 'play', 'charting_store', source_play_id FROM charting_store
    UNION SELECT 'play', 'participation_raw', pid FROM participation_raw
),
sources(id_kind, name) AS (
    SELECT 'game', unnest(['schedule_raw', 'charting_raw', 'charting_store', 'participation_raw', 'published_game_ids'])
    UNION ALL
    SELECT 'play', unnest(['charting_raw', 'charting_store', 'participation_raw'])
),
pairs AS (
    SELECT id_kind, l.name AS left_table, r.name AS right_table
    FROM sources l JOIN sources r USING (id_kind)
    WHERE l.name <> r.name
)
SELECT p.*, count(l.name) AS n_left, count(l.name) - count(r.name) AS n_missing,
       count(l.name) = count(r.name) AS contained
FROM pairs p
LEFT JOIN ids l ON l.id_kind = p.id_kind AND l.name = left_table
LEFT JOIN ids r ON r.id_kind = l.id_kind AND r.name = right_table AND r.id IS NOT DISTINCT FROM l.id
GROUP BY ALL
