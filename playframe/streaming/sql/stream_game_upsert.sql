-- uses: charting_ingest
WITH winning AS (
    SELECT * EXCLUDE (response_id, record_no)
    FROM charting_ingest
    WHERE source_game_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY source_game_id ORDER BY date_pulled DESC, response_id DESC) = 1
),
replacing AS (
    FROM winning w
    WHERE NOT EXISTS (
        FROM charting_store s WHERE s.source_game_id = w.source_game_id AND s.date_pulled >= w.date_pulled
    )
)
SELECT * FROM replacing
UNION ALL
SELECT * FROM charting_store ANTI JOIN replacing USING (source_game_id)
