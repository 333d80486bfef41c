SELECT * FROM charting_store
QUALIFY source_play_id IS NULL
     OR row_number() OVER (PARTITION BY source_play_id ORDER BY date_pulled DESC NULLS LAST, charting_store) = 1
