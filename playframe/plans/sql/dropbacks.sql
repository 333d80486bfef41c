-- uses: decoded_rows
SELECT p.*, c.* EXCLUDE (season)
FROM (FROM decoded_rows QUALIFY count(*) OVER (PARTITION BY pid) = 1) p
JOIN (FROM charting_store QUALIFY count(*) OVER (PARTITION BY source_play_id) = 1) c ON pid = source_play_id
WHERE n_pass_rushers > 0
