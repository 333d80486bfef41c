-- uses: refresh_rows
SELECT season,
       count(*) FILTER (fate <> 'added') AS n_before,
       count(*) FILTER (fate = 'removed') AS n_removed,
       count(*) FILTER (fate = 'added') AS n_added,
       count(*) FILTER (fate <> 'removed') AS n_after,
       CASE WHEN n_removed + n_added = 0 THEN 'untouched' WHEN n_after = 0 THEN 'emptied' ELSE 'rewritten' END
           AS outcome
FROM refresh_rows
WHERE season IS NOT NULL
GROUP BY season
