-- uses: stored_flags
SELECT flag, CASE grouping(season, week) WHEN 0 THEN 'week' WHEN 1 THEN 'season' ELSE 'all' END AS grain,
       season, week, count(value) AS n_known, count(*) FILTER (value) AS n_true, avg(value::INT) AS true_rate
FROM stored_flags
GROUP BY flag, ROLLUP (season, week)
