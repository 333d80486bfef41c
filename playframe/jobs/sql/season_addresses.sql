-- uses: season_participation, charting_refresh, charting_full_rebuild
WITH published AS (
    SELECT 1 AS run_no, 'charting' AS dataset, season, game_key, date_pulled FROM charting_store
    UNION ALL
    SELECT unnest([2, 3]), 'participation', season, game_key, NULL FROM season_participation
    UNION ALL
    SELECT 4, 'charting', season, game_key, date_pulled FROM charting_refresh
    UNION ALL
    SELECT 5, 'charting', season, game_key, date_pulled FROM charting_full_rebuild
)
SELECT run_no, dataset, season, file_format, concat_ws('/', dataset, file_format, season) AS address,
       count(*) AS n_rows, count(DISTINCT game_key) AS n_games, max(date_pulled) AS last_pulled
FROM (SELECT *, unnest(['parquet', 'csv']) AS file_format FROM published)
WHERE season IS NOT NULL
GROUP BY ALL
