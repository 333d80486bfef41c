-- uses: charting_refresh
SELECT season, source_game_id, count(*) AS n_rows, min(date_pulled) AS first_pulled, max(date_pulled) AS last_pulled
FROM charting_refresh
WHERE season IS NOT NULL
GROUP BY ALL
