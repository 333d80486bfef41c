WITH keys(table_name, key) AS (
    SELECT 'schedule_raw', gid::VARCHAR FROM schedule_raw
    UNION ALL SELECT 'charting_raw', pid::VARCHAR FROM charting_raw
    UNION ALL SELECT 'charting_store', source_play_id::VARCHAR FROM charting_store
    UNION ALL SELECT 'participation_raw', gameid || '/' || playid FROM participation_raw
    UNION ALL SELECT 'play_by_play', game_id || '/' || play_id FROM play_by_play
    UNION ALL SELECT 'published_game_ids', source_game_id::VARCHAR FROM published_game_ids
),
names AS (
    SELECT unnest(['schedule_raw', 'charting_raw', 'charting_store', 'participation_raw', 'play_by_play',
                   'published_game_ids']) AS table_name
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS n_null_keys,
       count(key) FILTER (n > 1) AS n_repeated_keys,
       n_rows > 0 AND n_null_keys = 0 AS passed
FROM names LEFT JOIN (SELECT *, count(*) AS n FROM keys GROUP BY ALL) USING (table_name)
GROUP BY table_name
