-- uses: participation_decode
SELECT route, defense_coverage_type AS coverage, count(*) AS n_plays, avg(was_pressure::INT) AS pressure_rate,
       median(time_to_throw) FILTER (isfinite(time_to_throw)) AS median_time
FROM participation_decode
WHERE route <> '' AND defense_coverage_type IS NOT NULL
GROUP BY CUBE (route, defense_coverage_type)
HAVING count(*) > 0
