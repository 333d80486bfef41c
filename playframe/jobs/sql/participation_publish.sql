-- uses: season_participation
SELECT calls.season::INT AS season,
       CASE
           WHEN calls.season NOT BETWEEN 2023 AND 2026 THEN 'unsupported'
           WHEN calls.season NOT IN (SELECT season FROM participation_raw) OR NOT EXISTS (FROM charting_store)
               THEN 'no_input'
           WHEN count(p.season) = 0 THEN 'not_one_to_one'
           ELSE 'published'
       END AS outcome,
       count(p.season) AS parquet_rows,
       count(p.season) AS csv_rows,
       count(p.season) FILTER (possession_team = '') AS n_no_possession,
       count(p.season) FILTER (players_on_play IS NULL) AS n_no_personnel
FROM range(2022, 2028) calls(season) LEFT JOIN season_participation p ON p.season = calls.season
GROUP BY calls.season
