-- uses: schedule_ingest, charting_ingest
WITH stale AS (
    SELECT source_game_id, season, week
    FROM (SELECT * FROM schedule_ingest WHERE updated IS NOT NULL AND source_game_id <> 6134)
    FULL JOIN (SELECT DISTINCT source_game_id, date_pulled FROM charting_store) USING (source_game_id)
    WHERE date_pulled IS NULL OR date_pulled < updated
),
needed AS (
    SELECT response_id
    FROM feed_responses
    WHERE req_year IN (SELECT season FROM stale) AND req_week IN (SELECT week FROM stale)
       OR (req_year IS NULL OR req_week IS NULL) AND req_gid IN (SELECT source_game_id FROM stale)
),
winning AS (
    SELECT * EXCLUDE (response_id, record_no)
    FROM charting_ingest
    WHERE response_id IN (FROM needed) AND source_game_id IN (SELECT source_game_id FROM stale)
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
