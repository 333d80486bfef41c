-- uses: fetched_plays
-- Every stored and new row of a refresh, with what becomes of it.
SELECT * EXCLUDE (is_kept), 'added' AS fate FROM fetched_plays WHERE is_kept
UNION ALL
SELECT *,
       CASE WHEN EXISTS (FROM fetched_plays f WHERE is_kept AND f.source_game_id IS NOT DISTINCT FROM s.source_game_id)
            THEN 'removed' ELSE 'kept' END
FROM charting_store s
